"""Allow or block URLs by host and path, using rule lists too large to fit in memory.

Rules are stored in a memory-mapped digest array with two kinds of entry: a host maps to the path
lengths of its rules, and a (host, path) pair maps to a verdict. Each URL therefore needs one lookup
per parent domain and one per path length used by those domains, regardless of the number of rules.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    regexp_extract,
    sort_array,
    translate,
)

from forecourt.llm.digest_array import MAX_BYTES, DigestArray
from forecourt.llm.workers import chunked_udf, text_or_empty

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_MATCH_TYPE = pa.struct([("rule", pa.string()), ("verdict", pa.string())])
# Separates the host from the path in a key. It cannot occur in either.
_KEY_SEPARATOR = "#"


def build_rule_index(rules: DataFrame, max_bytes: int = MAX_BYTES) -> DigestArray:
    """Build a lookup index of rules (host, path, verdict) for ``apply_url_rules``.

    A null path is treated as empty and matches every URL on the host. If duplicate rules conflict,
    block takes precedence. Rows with no host, or a verdict other than allow or block, are dropped.
    """
    rules = rules.select(
        _lower_ascii(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    ).filter(col("verdict").isin(ALLOW, BLOCK) & col("host").rlike(r"\A[^/?#]+\z"))
    path_lengths = sort_array(collect_set(F.length("path"))).cast("array<string>")
    hosts_df = rules.groupBy(col("host").alias("key")).agg(
        array_join(path_lengths, " ").alias("value")
    )
    verdicts_df = rules.groupBy(
        concat_ws(_KEY_SEPARATOR, "host", "path").alias("key")
    ).agg(F.max("verdict").alias("value"))
    return DigestArray.build(hosts_df.union(verdicts_df), max_bytes)


def apply_url_rules(
    pages: DataFrame, index: DigestArray, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and ends at ``/``, ``?`` or ``#``; its ASCII letters are
    lowercased. The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest match takes precedence, with ties going to the longer host. If no rule matches,
    ``rule`` is null and ``verdict`` is ``default``.

    All rows are preserved, including duplicates. Existing columns with these four names are
    overwritten. No shuffle is required, so skewed hosts add no cost.
    """
    host, path = (
        regexp_extract(text_or_empty(url_col), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    match_udf = chunked_udf(
        pages.sparkSession, partial(_match_rules, index), "rule string, verdict string"
    )
    rule_match = match_udf("path", "host")
    return pages.withColumns({"host": _lower_ascii(host), "path": path}).withColumns(
        {
            "rule": rule_match["rule"],
            "verdict": coalesce(rule_match["verdict"], lit(default)),
        }
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _iter_domain_suffixes(host: str, max_length: int) -> Iterator[str]:
    """Yield the host and its parent domains, skipping any longer than ``max_length``."""
    if len(host) <= max_length:
        yield host
    suffix = host[-max_length - 1 :]
    while "." in suffix:
        suffix = suffix.partition(".")[2]
        yield suffix


def _match_rules(index: DigestArray, paths: pa.Array, hosts: pa.Array) -> pa.Array:
    domains_by_host = {
        host: list(_iter_domain_suffixes(host, index.longest_key))
        for host in hosts.unique().to_pylist()
    }
    path_lengths = index.get(
        list({domain for domains in domains_by_host.values() for domain in domains})
    )
    probes_by_host = {
        host: sorted(
            (
                (domain, int(length))
                for domain in domains
                for length in path_lengths.get(domain, "").split()
            ),
            key=lambda probe: -len(probe[0]) - probe[1],
        )
        for host, domains in domains_by_host.items()
    }
    candidate_keys = [
        [
            domain + _KEY_SEPARATOR + path[:length]
            for domain, length in probes_by_host[host]
            if length <= len(path)
        ]
        for host, path in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
    ]
    verdicts = index.get(list({key for keys in candidate_keys for key in keys}))
    matched_keys = (
        next((key for key in keys if key in verdicts), None) for keys in candidate_keys
    )
    matches = [
        (key and key.replace(_KEY_SEPARATOR, ""), verdicts.get(key))
        for key in matched_keys
    ]
    return pa.array(matches, _RULE_MATCH_TYPE)
