"""Running payment totals, deduplicated so that a redelivered payment is counted only once."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import alias_columns
from tallyloom.session import map_concurrently
from tallyloom.streaming.arrivals import StreamRun
from tallyloom.streaming.sinks import KeyedTable, MonthlyPaymentSink, held_in_memory


def maintain_running_totals(
    run: StreamRun,
    name: str,
    payment_stream: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    finalize: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> KeyedTable:
    """Incrementally maintain ``aggregates`` per ``key`` in the table ``name``; they must be counts or sums.

    Each micro-batch adds its new payments to the stored totals of the affected keys. ``finalize`` may add columns
    to those rows or filter them before the upsert.
    """

    def aggregate_by_key(payments: DataFrame) -> DataFrame:
        return payments.groupBy(key).agg(*alias_columns(aggregates))

    dtypes = dict(aggregate_by_key(payment_stream).dtypes)
    table = KeyedTable(
        run.outputs.table(name),
        [key],
        finalize(aggregate_by_key(payment_stream)).schema,
    )
    seen_sink = MonthlyPaymentSink(
        run.spark, run.outputs.path(f"{name}_seen"), payment_stream.schema
    )

    def add_stored_totals(batch_totals: DataFrame) -> DataFrame:
        stored_totals = table.read(among=batch_totals.select(key)).select(
            key, F.struct(*aggregates).alias("held")
        )
        return batch_totals.join(stored_totals, key, "left").select(
            key,
            *(
                (F.col(column) + F.zeroifnull(f"held.{column}"))
                .cast(dtypes[column])
                .alias(column)
                for column in aggregates
            ),
        )

    def upsert_totals(payments: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            table.upsert(
                finalize(add_stored_totals(aggregate_by_key(payments))), batch_id
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch identifies the same new payments, regardless of which of the two writes had completed.
        with held_in_memory(batch_df.distinct()) as distinct_df, held_in_memory(
            seen_sink.unseen(distinct_df, batch_id)
        ) as new_payments:
            map_concurrently(
                run.spark,
                lambda write: write(new_payments, batch_id),
                [upsert_totals, seen_sink.append],
            )

    run.write(name, payment_stream, process_batch)
    return table
