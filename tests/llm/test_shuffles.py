import numpy as np
import pytest

from countersign.llm.arrays import mix64
from countersign.llm.shuffles import BLOCK_SCHEMA, PackedShuffle, assign_buckets
from countersign.llm.tasks import map_batches


@pytest.mark.parametrize(
    "shuffle", [PackedShuffle(3), PackedShuffle(300, fan_out=8, max_tasks=5)], ids=str
)
def test_single_and_multi_stage_shuffles_route_all_records_to_their_buckets(
    spark, shuffle
):
    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            blocks = shuffle.pack(
                mix64(ids.view(np.uint64)), [np.column_stack([ids, -ids])]
            )
            assert len(blocks[0]) <= shuffle.fan_out
            yield blocks

    def reduce_bucket(bucket, pairs):
        return (
            [bucket],
            [sorted(pairs[0::2])],
            [not pairs.reshape(-1, 2).sum(axis=1).any()],
        )

    blocks_df = map_batches(
        spark.range(5000, numPartitions=3), BLOCK_SCHEMA, pack_batches
    )
    result_df = shuffle.reduce(
        blocks_df,
        [np.int64],
        "bucket int, numbers array<long>, whole boolean",
        reduce_bucket,
    )
    buckets = assign_buckets(mix64(np.arange(5000, dtype=np.uint64)), shuffle.buckets)
    assert sorted(result_df.collect()) == [
        (b, np.flatnonzero(buckets == b).tolist(), True) for b in np.unique(buckets)
    ]
