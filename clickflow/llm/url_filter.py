"""Judge urls by host-and-path rules held in a sorted digest array.

The rules become two files in the shared folder: the sorted 64-bit xxHash keys
of all rule strings, and the strings themselves with their actions. Spark hands
both to every executor, where all workers map the same pages into memory. For
each url, the keys of every host suffix and path prefix that could be a rule
are found by one vectorised binary search a batch, and a hit counts only if the
stored string is equal, so colliding digests do no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.storage import shared_folder, write_bytes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ACTIONS = ("allow", "block")

# A list of this many rules is about 3 GB on each executor's disk; larger ones are refused.
MAX_RULES = 50_000_000


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class DigestArray:
    """The names of the files that hold the rules, and the lengths their paths have."""

    keys: str
    entries: str
    path_lengths: tuple[int, ...]

    def open(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map the keys, the entries' offsets and the entries of this executor's copy into memory."""
        table = np.memmap(SparkFiles.get(self.keys), dtype="<u8", mode="r").reshape(2, -1)
        return table[0, :-1], table[1], np.memmap(SparkFiles.get(self.entries), dtype="u1", mode="r")


def build_digest_array(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DigestArray:
    """Store rules ``(action, host, path prefix)`` and hand them to the executors.

    Of equal rules with different actions, ``block`` counts. At most
    ``MAX_RULES`` rules are taken: a rule list is kept whole on each executor.
    """
    actions: dict[tuple[str, str], str] = {}
    for action, host, path in rules:
        if action not in ACTIONS:
            raise ValueError(f"unknown action {action!r}")
        actions[host, path] = max(action, actions.get((host, path), ""))
        if len(actions) > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} url rules")
    entries = [f"{action[0]}{host}{path}".encode() for (host, path), action in actions.items()]
    keys = np.array([xxhash.xxh64_intdigest(e[1:]) for e in entries], dtype="<u8")
    order = np.argsort(keys, kind="stable")
    entries = [entries[i] for i in order]
    # One key more than there are rules keeps the files from being empty.
    offsets = np.concatenate([[0], np.cumsum([len(e) for e in entries], dtype="<u8")]).astype("<u8")
    table = np.stack([np.append(keys[order], np.uint64(2**64 - 1)), offsets])
    name = uuid.uuid4().hex
    folder = shared_folder(spark, "url-rules")
    for suffix, data in (("keys", table.tobytes()), ("entries", b"".join(entries) + b"\n")):
        write_bytes(spark, f"{folder}/{name}.{suffix}", data)
        spark.sparkContext.addFile(f"{folder}/{name}.{suffix}")
    return DigestArray(f"{name}.keys", f"{name}.entries", tuple(sorted({len(path) for _, path in actions})))


def _candidates(host: str, path: str, lengths: tuple[int, ...]) -> list[str]:
    """Every string that a rule fitting this url could have, the longest first."""
    labels = host.split(".")
    suffixes = [".".join(labels[i:]) for i in range(len(labels))]
    found = [suffix + path[:n] for suffix in suffixes for n in lengths if n <= len(path)]
    return sorted(found, key=len, reverse=True)


def judge_urls(urls: DataFrame, rules: DigestArray, id_col: str, url_col: str, default: str = "allow") -> DataFrame:
    """Per row: the id, ``host``, ``path``, the longest fitting ``rule`` and the ``verdict``.

    A rule fits its host and all subdomains if the path starts with the rule's
    path. Urls that no rule fits, and those without ``://`` or null, whose host
    and path are empty, get the default verdict and a null rule. Other columns
    are left out, so their names cannot clash.
    """
    parts = urls.select(
        F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    )

    @F.pandas_udf("rule string, verdict string")
    def match(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        keys, offsets, entries = rules.open()
        for hosts, paths in batches:
            tried = [_candidates(h, p, rules.path_lengths) for h, p in zip(hosts, paths, strict=True)]
            digests = np.fromiter((xxhash.xxh64_intdigest(c.encode()) for cs in tried for c in cs), dtype="<u8")
            first = np.searchsorted(keys, digests)
            hit = first < len(keys)
            hit[hit] = keys[first[hit]] == digests[hit]
            found, at = [], 0
            for candidates in tried:
                answer = (None, default)
                for k in at + np.flatnonzero(hit[at : at + len(candidates)]):
                    entry = _stored(keys, offsets, entries, int(first[k]), candidates[k - at].encode())
                    if entry:
                        answer = (candidates[k - at], ACTIONS[entry == b"b"])
                        break
                at += len(candidates)
                found.append(answer)
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    judged = parts.withColumn("judged", match("host", "path"))
    return judged.select(F.col("id").alias(id_col), "host", "path", "judged.rule", "judged.verdict")


def _stored(keys: np.ndarray, offsets: np.ndarray, entries: np.ndarray, at: int, rule: bytes) -> bytes | None:
    """The action's letter of the entry that has this very string, among those that share its digest."""
    digest = keys[at]
    while at < len(keys) and keys[at] == digest:
        entry = entries[int(offsets[at]) : int(offsets[at + 1])].tobytes()
        if entry[1:] == rule:
            return entry[:1]
        at += 1
    return None
