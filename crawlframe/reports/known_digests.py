"""A blocked Bloom filter of archived digests, stored as a table so that it never has to fit on one machine.

A digest's hash selects one 256-bit block and sets two bits in each of its four words (Putze,
Sanders and Singler, 2007). Building takes one aggregation and probing takes one join. At 16 digests per
block the filter uses under three bytes per digest and has a false positive rate of about 1 in 700.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, expr

from crawlframe.operators.captures import filter_with_text
from crawlframe.scaling.joins import lookup_join
from crawlframe.sources.datasets import Dataset, Layout

DIGESTS_PER_BLOCK = 16

# The bits that a digest sets in each word. A shift uses only the low six bits of the shift amount.
_BIT_MASKS = {
    f"word_{word}": f"(shiftleft(1L, hash(digest, {2 * word})) | shiftleft(1L, hash(digest, {2 * word + 1})))"
    for word in range(4)
}


def write_digest_filter(captures: DataFrame, dataset: Dataset) -> None:
    """Build a Bloom filter of the digests with stored content and write it to the ``digest_filter`` table."""
    digests = filter_with_text(captures).filter("digest IS NOT NULL").select("digest")
    num_blocks = (
        digests.agg(approx_count_distinct("digest")).first()[0] // DIGESTS_PER_BLOCK + 1
    )
    word_aggs = [expr(f"bit_or({mask}) AS {word}") for word, mask in _BIT_MASKS.items()]
    bloom_filter = _with_block(digests, num_blocks).groupBy("block").agg(*word_aggs)
    with dataset.transaction():
        dataset.note(blocks=num_blocks)
        dataset.replace("digest_filter", bloom_filter, Layout(sort_by=["block"]))


def with_maybe_known(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add ``maybe_known`` by probing the filter for ``digest``. False positives are rare; false negatives are impossible."""
    probed = lookup_join(
        _with_block(df, dataset.notes["blocks"]), dataset.read("digest_filter"), "block"
    )
    all_bits_set = " AND ".join(
        f"{word} & {mask} = {mask}" for word, mask in _BIT_MASKS.items()
    )
    return probed.selectExpr(*df.columns, f"({all_bits_set}) IS TRUE AS maybe_known")


def _with_block(df: DataFrame, num_blocks: int) -> DataFrame:
    return df.withColumn("block", expr(f"pmod(xxhash64(digest), {num_blocks})"))
