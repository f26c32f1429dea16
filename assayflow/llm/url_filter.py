"""URL filtering against a sorted array of 64-bit digests.

Rules and blocked words are hashed with xxhash; the sorted digests, their full strings and verdicts form one file that
every executor fetches once and maps into memory, so its workers share the pages. For each URL the digests of all strings
that a rule for it could have are looked up in one vectorised binary search, and each hit is confirmed on the stored
string, so colliding digests do no harm.
"""

from __future__ import annotations

import os
import re
import tempfile
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# (verdict, host and path prefix): a rule fits its host and all subdomains; the longest rule that fits decides.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
# Words that block a host which no rule fits, if they stand alone between its dots and hyphens.
BLOCKED_WORDS = ("ads", "adult", "bet", "bets", "casino", "pills", "porn", "spam")
MOST_BYTES = 1 << 30


def write_digests(rules: tuple[tuple[str, str], ...], words: tuple[str, ...], path: str) -> None:
    """One file: the count, then sorted digests, ends of the strings, verdicts (1 blocks), and the strings."""
    entries = {text.encode(): verdict == "block" for verdict, text in rules} | {f"word {w}".encode(): True for w in words}
    keys = sorted((xxhash.xxh64_intdigest(text), text) for text in entries)
    with open(path, "wb") as out:
        out.write(np.array([len(keys)], np.uint64).tobytes())
        out.write(np.array([k for k, _ in keys], np.uint64).tobytes())
        out.write(np.cumsum([len(t) for _, t in keys]).astype(np.uint64).tobytes())
        out.write(bytes(entries[t] for _, t in keys))
        out.write(b"".join(t for _, t in keys))


class DigestArray:
    """A digest file mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view(np.uint64)[0])
        self.digests = data[8 : 8 + 8 * n].view(np.uint64)
        self.ends = data[8 + 8 * n : 8 + 16 * n].view(np.uint64)
        self.blocks = data[8 + 16 * n : 8 + 17 * n]
        self.strings = data[8 + 17 * n :]
        self.path_lengths = sorted({len(t) - t.find(b"/") for t in map(self.string, range(n)) if b"/" in t})

    def string(self, i: int) -> bytes:
        return self.strings[int(self.ends[i - 1]) if i else 0 : int(self.ends[i])].tobytes()

    def find(self, texts: list[bytes]) -> np.ndarray:
        """The entry of each text, or -1."""
        keys = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
        at = np.searchsorted(self.digests, keys)
        out = np.full(len(texts), -1)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == keys) if len(self.digests) else ():
            j = int(at[i])
            while j < len(self.digests) and self.digests[j] == keys[i]:
                if self.string(j) == texts[i]:
                    out[i] = j
                    break
                j += 1
        return out


@cache
def _mapped(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


def judge(array: DigestArray, hosts: list[str], paths: list[str]) -> list[tuple[str | None, str]]:
    """(rule, verdict) of each URL."""
    texts: list[bytes] = []
    spans: list[tuple[int, int]] = []
    for host, path in zip(hosts, paths, strict=True):
        first, raw = len(texts), path.encode()
        labels = host.encode().split(b".")
        tails = [b".".join(labels[i:]) for i in range(len(labels))]
        texts += [tail + raw[:n] for tail in tails for n in array.path_lengths if n <= len(raw)]
        texts += [b"word " + w for w in re.split(rb"[.-]", host.encode()) if w]
        spans.append((first, len(texts)))
    entries = array.find(texts)
    out = []
    for first, last in spans:
        hits = [(len(texts[i]), texts[i], entries[i]) for i in range(first, last) if entries[i] >= 0]
        rules = [x for x in hits if not x[1].startswith(b"word ")]
        best = max(rules or hits, default=None)
        out.append((best[1].decode() if rules else None, "block" if best and array.blocks[best[2]] else "allow"))
    return out


def filter_urls(pages: DataFrame, rules: tuple = RULES, words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """`pages` (url) with the columns host, path, rule and verdict.

    The host lies between `://` and the next `/`, `?` or `#`, with A-Z lower-cased, and the path follows it up to `?` or
    `#`; both are empty for a null url and one without `://`. The longest rule that fits decides. Where none fits, a blocked
    word in the host blocks, and everything else is allowed. Columns of these names are replaced, repeated rows stay.
    Rules and words must fit into `MOST_BYTES`.
    """
    if sum(len(x) + 17 for x in [*(t for _, t in rules), *words]) > MOST_BYTES:
        raise ValueError(f"rules and words take more than {MOST_BYTES} bytes")
    name = _publish(pages.sparkSession, tuple(map(tuple, rules)), tuple(words))

    def verdicts(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = judge(_mapped(name), hosts.to_pylist(), paths.to_pylist())
        return pa.StructArray.from_arrays([pa.array([r for r, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())], ["rule", "verdict"])

    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": F.translate(host, upper, lower), "path": path})
    return judged.withColumn("__found", F.arrow_udf(verdicts, "struct<rule:string,verdict:string>")("host", "path")).select(
        *judged.columns, "__found.rule", "__found.verdict"
    )


def _publish(spark: SparkSession, rules: tuple, words: tuple[str, ...]) -> str:
    """Hand the digest file to all executors; the same rules are handed out once."""
    name = f"url-digests-{sha256(repr((rules, words)).encode()).hexdigest()[:16]}"
    if name not in {os.path.basename(x) for x in spark.sparkContext.listFiles}:
        path = os.path.join(tempfile.mkdtemp(prefix="url-digests-"), name)
        write_digests(rules, words, path)
        spark.sparkContext.addFile(path)
    return name
