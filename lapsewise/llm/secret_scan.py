"""Credential detection using regex patterns and proximity matching.

Some strings are secrets on their own. Others, such as a random-looking token, a username or a host,
are harmless alone but grant access in combination. Each candidate is an interval in its text, and
an interval join within each paragraph or configuration section finds the weak candidates that have
a complementary candidate nearby. No Python runs on the executors, and no text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lapsewise.execution import checkpoint
from lapsewise.llm.corpus import with_surrogate_key

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex rule that detects one kind of credential component.

    Candidates are the leftmost non-overlapping matches of ``pattern`` that also match ``check``.
    A ``weak`` candidate is only reported together with a complementary candidate: a secret with an
    identifier or an endpoint, and either of those with a secret.
    """

    kind: str
    role: str
    pattern: str
    check: str = ""
    weak: bool = False


_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_PATTERN = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}[A-Za-z0-9+/_.=-]+"
_VALUE_PREFIX_PATTERN = r"""^[^:=]*[:=][\x20"']*+"""

DETECTORS = (
    Detector("assign", SECRET, _ASSIGNMENT_PATTERN, _VALUE_PREFIX_PATTERN + ".{8}"),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}"),
    Detector("hex", SECRET, "[0-9a-f]{32,}"),
    Detector(
        "short",
        SECRET,
        _ASSIGNMENT_PATTERN,
        _VALUE_PREFIX_PATTERN + ".{4,7}$",
        weak=True,
    ),
    Detector(
        "opaque",
        SECRET,
        r"(?<![\w+/-])[\w+/-]{20,}={0,2}",
        "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        weak=True,
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:(?:client|account|key)_?id|user(?:_?name)?|login){_ASSIGNMENT_OPERATOR_PATTERN}[\w@.-]{{3,}}",
        weak=True,
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        r"""(?i)(?:https?|s?ftp|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]+"""
        rf"""|(?:host|server|endpoint){_ASSIGNMENT_OPERATOR_PATTERN}[^\s"'<>;,]{{4,}}""",
        weak=True,
    ),
)

# A blank line or a section header such as [production] begins a new scope.
_SCOPE_BREAK = Detector("scope", "", r"\n[\x20\t\r]*(?=\n|\[[^\]\n]*\][\x20\t\r]*\n)")


def _pieces(rank: int, detector: Detector, matches: Column) -> Column:
    """Build a struct per match with its length, validity and gap from the previous match."""
    gaps = when(size(matches) > 0, split("text", detector.pattern)).otherwise(matches)
    pairs = zip_with(
        matches,
        F.slice(gaps, 1, size(matches)),
        lambda match, gap: struct(match.alias("match"), length(gap).alias("gap")),
    )
    return transform(
        pairs,
        lambda pair, index: struct(
            lit(rank).alias("rank"),
            index.alias("number"),
            pair["gap"].alias("gap"),
            length(pair["match"]).alias("length"),
            pair["match"].rlike(detector.check).alias("valid"),
        ),
    )


def _find_candidates(keyed_docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return each candidate's ``key``, ``scope``, ``start``, ``end`` and detector index (``rank``)."""

    def extract_matches(pattern: str) -> Column:
        return regexp_extract_all("text", lit(pattern), 0)

    match_cols = {
        detector.pattern: f"matches_{rank}" for rank, detector in enumerate(detectors)
    }
    docs_with_matches = keyed_docs.withColumns(
        {name: extract_matches(pattern) for pattern, name in match_cols.items()}
    )
    has_multiple_matches = sum(size(name) for name in match_cols.values()) > 1
    scope_breaks = when(
        has_multiple_matches, extract_matches(_SCOPE_BREAK.pattern)
    ).otherwise(array())
    match_structs = concat(
        _pieces(-1, _SCOPE_BREAK, col("breaks")),
        *[
            _pieces(rank, detector, col(match_cols[detector.pattern]))
            for rank, detector in enumerate(detectors)
        ],
    )

    # Spark's regex extraction returns no offsets, so use a running sum of gap and match lengths.
    detector_window = Window.partitionBy("key", "rank").orderBy("number")
    end_offset = F.sum(col("gap") + col("length")).over(detector_window)
    is_break = col("rank") < 0
    return (
        docs_with_matches.withColumn("breaks", scope_breaks)
        .select("key", inline(match_structs))
        .repartition("key")
        .withColumn("end", end_offset)
        .filter("valid")
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "scope", count_if(is_break).over(Window.partitionBy("key").orderBy("start"))
        )
        .filter(~is_break)
        .select("key", "scope", "start", "end", "rank")
    )


def _match_weak_candidates(
    weak_candidates: DataFrame, candidates: DataFrame, reach: int
) -> DataFrame:
    """Return the weak candidates that have a complementary candidate within ``reach``.

    The range join uses bins of width ``reach``, so its cost stays linear for texts with many
    candidates. The result may contain duplicates.
    """

    def explode_bins(intervals: DataFrame, margin: int) -> DataFrame:
        first_bin = floor((col("start") - margin) / reach)
        last_bin = floor((col("end") + margin) / reach)
        return intervals.withColumn("bin", explode(sequence(first_bin, last_bin)))

    distance = greatest(
        col("part.start") - col("weak.end"), col("weak.start") - col("part.end")
    )
    join_conditions = [
        *[
            col(f"weak.{name}") == col(f"part.{name}")
            for name in ("key", "scope", "bin")
        ],
        col("weak.is_secret") != col("part.is_secret"),
        distance.between(0, reach),
    ]
    binned_candidates = explode_bins(candidates, reach).alias("part")
    return (
        explode_bins(weak_candidates, 0)
        .alias("weak")
        .join(binned_candidates, join_conditions, "left_semi")
        .drop("bin")
    )


def scan_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 400
) -> DataFrame:
    """Scan each input row for credentials and return its ``doc_id`` and ``findings``.

    A finding has a ``kind``, a ``role``, a ``start`` and an exclusive ``end`` in code points. It is
    ``linked`` if it is reported only because of a complementary candidate, which must be in the
    same scope, not overlap it and be at most ``reach`` code points away. Findings are sorted by
    start and then in the order of ``detectors``. A null or empty text has no findings; duplicate
    rows and rows with a null id are scanned like any other.
    """
    if reach < 1:
        raise ValueError("reach must be at least one code point")

    def get_detector_attr(attribute: str) -> Column:
        return lit([getattr(detector, attribute) for detector in detectors])[
            col("rank")
        ]

    keyed_docs = with_surrogate_key(docs)
    candidates = checkpoint(_find_candidates(keyed_docs, detectors))
    candidates = candidates.withColumn("is_secret", get_detector_attr("role") == SECRET)
    is_weak = get_detector_attr("weak")
    reported = candidates.filter(~is_weak).unionByName(
        _match_weak_candidates(candidates.filter(is_weak), candidates, reach)
    )

    finding = struct(
        get_detector_attr("kind").alias("kind"),
        get_detector_attr("role").alias("role"),
        "start",
        "end",
        is_weak.alias("linked"),
    )
    sorted_findings = sort_array(
        collect_set(struct("start", "rank", finding.alias("finding")))
    )
    findings_by_key = reported.groupBy("key").agg(
        sorted_findings["finding"].alias("findings")
    )
    findings = coalesce("findings", array()).alias("findings")
    return keyed_docs.join(findings_by_key, "key", "left").select("doc_id", findings)
