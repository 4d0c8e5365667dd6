-- One row per payment.
SELECT DISTINCT * FROM card_transactions
