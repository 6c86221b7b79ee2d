"""Batch recomputation cost for a keyed table as stored batches accumulate."""

from tallyloom.streaming.sinks import StreamTarget


def test_batch_is_not_recomputed_per_stored_batch(spark, tmp_path):
    table = StreamTarget(spark, str(tmp_path)).table("totals", "id")
    for batch_id in range(4):
        table.upsert(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    evaluation_count = spark.sparkContext.accumulator(0)

    def count_evaluations(batches):
        evaluation_count.add(1)
        yield from batches

    batch_df = spark.range(3, 5, 1, 1).mapInArrow(count_evaluations, "id bigint")
    assert sorted(row.id for row in table.with_stored(batch_df, 4).collect()) == [
        3,
        3,
        4,
    ]
    assert evaluation_count.value == 2
