SELECT user_id, revenue, place FROM ${user_revenue_concentration} WHERE place <= 15
