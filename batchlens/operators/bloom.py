"""Bloom filters built, stored, combined and probed as Spark jobs.

A filter is a table of 64-bit words ``(word, bits)`` plus its spec ``(m, k,
hash_family)``. Position i (0 <= i < k) of a key is
``pmod(xxhash64(key, i), m)`` with i an INT by default; Spark's xxhash64 is
deterministic, so training twice on the same keys gives the same filter on
any cluster. The ``md5-hex15`` family reads the first 15 hex digits of
``md5('i:key')`` instead, slower but reproducible outside Spark.

Training explodes every key into its k positions and ORs the bits of each
64-bit word with a partial aggregate, so no key list ever passes through
the Spark driver. Probing packs the words into one row of m / 8 bytes, a size
that follows from the spec alone, and broadcasts it to the scan of the text.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.text import tokens

# Hash families: Spark's xxhash64 of (key, i), the fast default, and the
# first 15 hex digits of md5('i:key'), which other engines can reproduce.
HASH_FAMILY = "xxhash64-int-seed"
MD5_FAMILY = "md5-hex15"
HASH_FAMILIES = (HASH_FAMILY, MD5_FAMILY)

@dataclass(frozen=True)
class BloomSpec:
    """Size and hash identity of a Bloom filter."""

    m: int
    k: int
    hash_family: str = HASH_FAMILY

    @property
    def words(self) -> int:
        return (self.m + 63) // 64


def bloom_size(n: int, p: float, hash_family: str = HASH_FAMILY) -> BloomSpec:
    """Spec for n expected members at false-positive rate p:
    ``m = floor(-n ln p / (ln 2)^2)`` bits and ``k = round(m ln 2 / n)``
    hash positions (half rounds up), both at least 1."""
    if n <= 0:
        raise ValueError("n must be positive")
    if not 0 < p < 1:
        raise ValueError("p must lie strictly between 0 and 1")
    if hash_family not in HASH_FAMILIES:
        raise ValueError(f"unknown hash family {hash_family!r}")
    m = max(1, int(math.floor(-n * math.log(p) / (math.log(2) ** 2))))
    k = max(1, int(math.floor(m * math.log(2) / n + 0.5)))
    return BloomSpec(m, k, hash_family)


def key_positions(key: Column, spec: BloomSpec) -> Column:
    """Array of the k bit positions of a key."""
    m = F.lit(spec.m).cast("long")
    if spec.hash_family == MD5_FAMILY:
        def position(i: Column) -> Column:
            digest = F.md5(F.concat(i.cast("string"), F.lit(":"), key))
            return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), m)
    else:
        def position(i: Column) -> Column:
            return F.pmod(F.xxhash64(key, i), m)
    return F.transform(F.sequence(F.lit(0), F.lit(spec.k - 1)), position)


def build_bloom(df: DataFrame, key: str, spec: BloomSpec) -> DataFrame:
    """Filter words ``(word, bits)`` over the non-null, non-empty keys.

    Whole keys are members, untrimmed and case-sensitive; duplicates set the
    same bits again.
    """
    members = df.where(F.col(key).isNotNull() & (F.col(key) != "")).select(key)
    pos = members.select(F.explode(key_positions(F.col(key), spec)).alias("pos"))
    return pos.groupBy(F.shiftright("pos", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pos % 64 as int))")).alias("bits")
    )


def count_members(df: DataFrame, key: str) -> DataFrame:
    """One row ``members``: distinct non-null, non-empty keys."""
    return df.where(F.col(key).isNotNull() & (F.col(key) != "")).agg(
        F.count_distinct(key).alias("members")
    )


def bits_set(words: DataFrame) -> DataFrame:
    """One row ``bits_set``: the number of one bits of a filter."""
    return words.agg(F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).cast("bigint").alias("bits_set"))


def union_bloom(a: tuple[BloomSpec, DataFrame], b: tuple[BloomSpec, DataFrame]
                ) -> tuple[BloomSpec, DataFrame]:
    """Filter that screens for either key list: the bitwise OR of two
    filters. Filters of different size, k or hash family are refused."""
    (sa, wa), (sb, wb) = a, b
    if sa != sb:
        raise ValueError(f"cannot combine Bloom filters with different specs: {sa} and {sb}")
    words = wa.unionByName(wb).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return sa, words


def save_bloom(spark: SparkSession, spec: BloomSpec, words: DataFrame, path: str,
               extra: dict | None = None) -> None:
    """Persist a filter: its words as Parquet and its spec as one JSON row.
    An existing filter at ``path`` is never replaced."""
    words.select(F.col("word").cast("long"), F.col("bits").cast("long")).write.mode(
        "errorifexists"
    ).parquet(f"{path}/words")
    meta = {"m": spec.m, "k": spec.k, "hash_family": spec.hash_family, **(extra or {})}
    spark.createDataFrame([(json.dumps(meta),)], "spec string").coalesce(1).write.mode(
        "errorifexists"
    ).text(f"{path}/spec")


def load_bloom(spark: SparkSession, path: str) -> tuple[BloomSpec, DataFrame]:
    """Read a filter written by ``save_bloom``."""
    meta = json.loads(spark.read.text(f"{path}/spec").first()[0])
    spec = BloomSpec(int(meta["m"]), int(meta["k"]), meta["hash_family"])
    if spec.hash_family not in HASH_FAMILIES:
        raise ValueError(f"unsupported hash family {spec.hash_family!r}")
    return spec, spark.read.parquet(f"{path}/words")


def packed_filter(spec: BloomSpec, words: DataFrame) -> DataFrame:
    """One row ``bloom``: the filter's ``spec.words`` words as an array, those
    without a bit included."""
    empty = words.sparkSession.range(spec.words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    whole = empty.unionByName(words.select("word", "bits")).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return whole.agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("w")).select(
        F.col("w.bits").alias("bloom"))


def may_contain(token: Column, spec: BloomSpec, packed: Column) -> Column:
    """True when all k bits of ``token`` are set in the packed filter."""
    return F.forall(
        key_positions(token, spec),
        lambda pos: F.bit_get(F.get(packed, F.shiftright(pos, 6).cast("int")), (pos % 64).cast("int")) == 1,
    )


#: The largest filter that is sent to every executor, enough for about 220
#: million keys at a false-positive rate of 1%.
LARGEST_FILTER_BYTES = 256 << 20


def bloom_probe(df: DataFrame, text: str, spec: BloomSpec, words: DataFrame) -> DataFrame:
    """Rows of ``df``, a table or a stream, where at least one token of
    ``text`` may be a member.

    Each passing row appears once; null lines never pass. Members always
    pass (no false negatives); other rows pass with about the filter's
    false-positive rate per distinct token. The text is not shuffled: every
    executor gets the whole filter. One of more than LARGEST_FILTER_BYTES is
    refused with a ValueError; match such keys with ``keyword_lines``.
    """
    if spec.m // 8 > LARGEST_FILTER_BYTES:
        raise ValueError(f"a Bloom filter of {spec.m // 8} bytes is too large to send to every executor "
                         f"(at most {LARGEST_FILTER_BYTES})")
    passes = F.exists(tokens(F.col(text)), lambda token: may_contain(token, spec, F.col("bloom")))
    return df.join(F.broadcast(packed_filter(spec, words)), passes, "left_semi")
