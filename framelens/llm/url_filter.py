"""Match URLs against allow and block rules stored in a sorted, memory-mapped index of digests.

A rule consists of a host and a path prefix. It matches URLs on that host or its subdomains whose
path starts with the prefix. The longest matching rule wins, with ties broken by the longer host.
If the same rule both allows and blocks, blocking takes precedence.

Spark sorts the rules by their 64-bit xxHash and writes them as Arrow files. Each executor fetches
the files once and memory-maps them, so its Python workers share one copy. URLs are not shuffled:
the digests of their candidate rules are looked up by binary search, and each hit is verified
against the stored rule string to guard against hash collisions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelens.functions.columns import ColumnOrName, array_literal
from framelens.llm.arrays import expand_groups
from framelens.runtime import (
    collect_at_most,
    get_file_system,
    scratch_tables,
    new_work_folder_path,
)

# Every executor stores the full index on local disk. This limit allows about 300 million rules.
MAX_INDEX_BYTES = 16 * 2**30
SHARD_BYTES = 64 * 2**20
MAX_SHAPES = 100_000

# Fixed overhead per rule: digest, string offset and verdict.
_BYTES_PER_RULE = 13
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: ColumnOrName) -> Column:
    """Extract the host: the text from the first ``://`` to the next ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Returns an empty string if the URL is null or has no ``://``.
    """
    return _lower_ascii(
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


@dataclass(frozen=True)
class UrlFilter:
    """A rule index that has been distributed to the executors.

    ``shapes`` lists the distinct combinations of host label count and path length among the rules,
    so a URL needs at most one lookup per shape.
    """

    shards: list[str]
    shapes: list[dict[str, int]]
    digest_bits: int

    @classmethod
    def build(
        cls, rules: DataFrame, digest_bits: int = 64, shard_bytes: int = SHARD_BYTES
    ) -> Self:
        """Build an index from rows of ``host``, ``path`` and ``verdict`` ('allow' or 'block').

        A null path matches every path. Rules with no host, an unknown verdict or a non-empty path
        without a leading slash are ignored. Results do not depend on ``digest_bits``.
        """
        spark = rules.sparkSession
        index_dir = new_work_folder_path(spark, "url-rules")
        with scratch_tables(spark, "url-rules") as store:
            normalised_df = store(_normalise_rules(rules))
            rule_bytes = F.octet_length("rule") + _BYTES_PER_RULE
            index_bytes = normalised_df.agg(F.sum(rule_bytes)).first()[0] or 0
            if index_bytes > MAX_INDEX_BYTES:
                raise ValueError(f"the rules take more than {MAX_INDEX_BYTES:,} bytes")
            shapes = normalised_df.select("n_labels", "path_length").distinct()
            shapes = collect_at_most(shapes, MAX_SHAPES, "shapes of rules")
            (
                normalised_df.select(
                    _rule_digest(F.col("rule"), digest_bits), "rule", "blocks"
                )
                .repartitionByRange(1 + index_bytes // shard_bytes, "digest")
                .sortWithinPartitions("digest")
                .mapInArrow(_serialise_batches, "shard binary")
                # The text writer outputs a string's bytes unchanged and works on any file system.
                .select(F.col("shard").cast("string"))
                .write.text(index_dir, compression="none")
            )
        fs, pattern = get_file_system(spark, f"{index_dir}/part-*")
        paths = [
            status.getPath() for status in fs.globStatus(pattern) if status.getLen()
        ]
        for path in paths:
            spark.sparkContext.addFile(path.toString())
        return cls(
            [path.getName() for path in paths],
            [s.asDict() for s in shapes],
            digest_bits,
        )

    def judge(
        self, pages: DataFrame, url_col: str = "url", default: str = "allow"
    ) -> DataFrame:
        """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to each row.

        Existing columns with these names are replaced. If no rule matches, ``rule`` is null and
        ``verdict`` is ``default``. Null and malformed URLs never match.
        """
        lookup_udf = _make_lookup_udf(self.shards)
        is_blocked = F.col("rule.blocks")
        verdict = (
            F.when(is_blocked, "block").when(~is_blocked, "allow").otherwise(default)
        )
        return (
            pages.withColumns({"host": url_host(url_col), "path": url_path(url_col)})
            .withColumn(
                "rule", lookup_udf(self._candidates(F.col("host"), F.col("path")))
            )
            .withColumns({"rule": F.col("rule.rule"), "verdict": verdict})
        )

    def _candidates(self, host: Column, path: Column) -> Column:
        """Generate a URL's candidate rules and their digests, highest precedence first."""
        labels = F.split(host, r"\.")

        def is_applicable(shape: Column) -> Column:
            return (shape.n_labels <= F.size(labels)) & (
                shape.path_length <= F.length(path)
            )

        def build_candidate(shape: Column) -> Column:
            domain = F.array_join(F.slice(labels, -shape.n_labels, shape.n_labels), ".")
            rule = F.concat(domain, F.left(path, shape.path_length))
            digest = _rule_digest(rule, self.digest_bits)
            return F.struct(F.length(rule), shape.n_labels, digest, rule.alias("rule"))

        shapes = array_literal(self.shapes, "struct<n_labels: int, path_length: int>")
        return F.sort_array(
            F.transform(F.filter(shapes, is_applicable), build_candidate), asc=False
        )


def _lower_ascii(text: ColumnOrName) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _rule_digest(rule: Column, bits: int) -> Column:
    return F.shiftright(F.xxhash64(rule), 64 - bits).alias("digest")


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Return one row per distinct valid rule: its host and path string, shape and block flag."""
    host = _lower_ascii("host")
    path = F.coalesce("path", F.lit(""))
    is_valid = host.rlike(r"^[^/]+\z") & path.rlike(r"^(/|\z)")
    return (
        rules.where(is_valid & F.col("verdict").isin("allow", "block"))
        .groupBy(
            F.concat(host, path).alias("rule"),
            F.size(F.split(host, r"\.")).alias("n_labels"),
            F.length(path).alias("path_length"),
        )
        .agg(F.bool_or(F.col("verdict") == "block").alias("blocks"))
    )


def _serialise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch_list[0].schema) as writer:
            writer.write_batch(pa.concat_batches(batch_list))
        yield pa.record_batch({"shard": [sink.getvalue().to_pybytes()]})


def _make_lookup_udf(shard_names: list[str]) -> Callable[[Column], Column]:
    @F.arrow_udf("rule string, blocks boolean")
    def lookup_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Shard columns are zero-copy views of the memory-mapped files.
        mapped_files = [pa.memory_map(SparkFiles.get(name)) for name in shard_names]
        shards = [pa.ipc.open_stream(file).read_next_batch() for file in mapped_files]
        for candidates in batches:
            yield _first_matching_rule(candidates, shards)

    return lookup_rules


def _first_matching_rule(
    candidates: pa.ListArray, shards: list[pa.RecordBatch]
) -> pa.StructArray:
    """Return the first candidate in each list that exists in the index, or null if none does."""
    probes = candidates.flatten()
    digests = probes.field("digest").to_numpy()
    rules = probes.field("rule")
    is_match, is_blocked = np.zeros((2, len(probes)), dtype=bool)
    for shard in shards:
        keys = shard["digest"].to_numpy()
        in_range = np.flatnonzero((keys[0] <= digests) & (digests <= keys[-1]))
        starts = np.searchsorted(keys, digests[in_range], side="left")
        hit_idx, collision_idx = expand_groups(
            np.searchsorted(keys, digests[in_range], side="right") - starts
        )
        entries = shard.take(starts[hit_idx] + collision_idx)
        probe_idx = in_range[hit_idx]
        is_equal = pc.equal(entries["rule"], rules.take(probe_idx)).to_numpy(
            zero_copy_only=False
        )
        is_match[probe_idx[is_equal]] = True
        is_blocked[probe_idx[is_equal]] = entries["blocks"].to_numpy(
            zero_copy_only=False
        )[is_equal]
    match_idx = np.flatnonzero(is_match)
    url_idx, _ = expand_groups(candidates.value_lengths().to_numpy())
    first_match_idx = np.full(len(candidates), len(probes))
    np.minimum.at(first_match_idx, url_idx[match_idx], match_idx)
    results = pa.StructArray.from_arrays(
        [rules, pa.array(is_blocked)], ["rule", "blocks"]
    )
    return results.take(pa.array(first_match_idx, mask=first_match_idx == len(probes)))
