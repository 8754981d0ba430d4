"""Detect secrets in documents and classify them by their owner and repository counts across the corpus.

A string published by many unrelated owners is a documentation example; a random-looking string with a single
owner is probably live. The implementation uses only Spark SQL functions. Candidates are reduced to lengths and
SHA-256 hashes during the scan, so no plaintext secret is written to a scratch table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from barweave.llm.frames import (
    join_results,
    salted_lookup_join,
    named,
    row_key,
    materialize,
    text_of,
)


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of secret. A finding spans the full match, and ``group`` captures the secret.

    Matches are leftmost and non-overlapping; those with a secret shorter than ``min_length`` are then dropped.
    A ``tentative`` match is reported only if it is not classified as an example or a placeholder.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    tentative: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
    # Documented token prefixes of widely used services.
    Detector(
        "service",
        r"(?:gh[opsur]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,}",
        tentative=True,
    ),
    # Long alphanumeric strings that mix digits, uppercase and lowercase letters.
    Detector(
        "random",
        r"(?<![A-Za-z0-9])(?=[A-Za-z0-9]{24})(?=[A-Za-z]*+[0-9])(?=[a-z0-9]*+[A-Z])(?=[A-Z0-9]*+[a-z])[A-Za-z0-9]+",
        tentative=True,
    ),
)

# Keywords and character sequences that indicate a placeholder value.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|x{6}|0{8}|12345678"
_MIN_DISTINCT_CHARACTERS = 5

_FINDINGS_TYPE = "array<struct<start: long, end: long, kind: string, verdict: string, owners: long, repositories: long>>"


@dataclass(frozen=True)
class OwnershipConfig:
    """Document ownership columns and the thresholds for classifying a secret as a copied example.

    An example needs at least ``example_owners`` owners, or ``example_repositories`` repositories across at least two
    owners. Null owners count as one unknown owner, and an owner's null repositories count as one repository.
    """

    owner_column: str = "source"
    repository_column: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 20


def scan_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    detectors: Sequence[Detector] = DETECTORS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id and ``findings``, sorted by start offset and then by detector order.

    A finding has ``start`` and exclusive ``end`` offsets in code points, its ``kind``, the number of ``owners``
    and ``repositories`` with the same secret, and a ``verdict``: ``example`` if it is widely copied, otherwise
    ``placeholder`` if it looks like a dummy value, otherwise ``live`` for one owner and ``shared`` for several.

    Null and empty texts have no findings, and texts are never truncated. Rows with a duplicate or null id are
    each scanned using their own text, and duplicate rows do not affect the counts. Other columns are ignored,
    and empty input produces empty output.
    """
    findings = _classify_findings(
        documents, ownership, detectors, id_column, text_column
    )
    finding = struct(
        "start", "detector", "end", "kind", "verdict", "owners", "repositories"
    )
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda entry: entry.dropFields("detector")
    )
    keys = documents.select(row_key(id_column, text_column).alias("key"))
    joined = keys.join(
        findings.groupBy("key").agg(sorted_findings.alias("findings")), "key", "left"
    )
    findings_or_empty = coalesce("findings", array().cast(_FINDINGS_TYPE))
    return joined.select(
        col("key.id").alias(id_column), findings_or_empty.alias("findings")
    )


def redact_secrets(
    documents: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    detectors: Sequence[Detector] = DETECTORS,
    replacement: str = "<SECRET>",
    exempt_verdicts: Sequence[str] = ("example",),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Redact findings whose verdict is not in ``exempt_verdicts``, preserving all document columns.

    Overlapping findings are merged into one replacement. Texts with nothing to redact, including nulls, are
    unchanged; redacted texts also have invalid UTF-8 replaced. All rows are kept, including duplicates and null ids.
    """
    findings = _classify_findings(
        documents, ownership, detectors, id_column, text_column
    )
    spans = findings.where(~col("verdict").isin(list(exempt_verdicts))).select(
        "key", "bytes.*"
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("reach", F.max("end").over(preceding_window))
    gap = struct(coalesce("reach", lit(0)).alias("first"), col("start").alias("stop"))
    gaps = sort_array(collect_list(when(gap["first"] <= gap["stop"], gap)))
    redaction_plans = spans.groupBy("key").agg(
        struct(gaps.alias("gaps"), F.max("end").alias("tail")).alias("value")
    )

    joined, plan = join_results(
        documents, row_key(id_column, text_column), materialize(redaction_plans)
    )
    text = named(text_column)
    # Offsets were computed after replacing invalid UTF-8, so sanitize the text the same way before slicing.
    joined = joined.withColumn(
        text_column, when(plan.isNull(), text).otherwise(text_of(text_column))
    )

    def apply_redactions(text_bytes: Column) -> Column:
        parts = transform(
            plan["gaps"],
            lambda span: text_bytes.substr(
                span["first"] + 1, span["stop"] - span["first"]
            ),
        )
        return concat_ws(
            replacement,
            parts.cast("array<string>"),
            substr(text_bytes, plan["tail"] + 1).cast("string"),
        )

    # Slicing bytes avoids scanning from the start of the text, and as a lambda argument they are copied only once.
    redacted = transform(array(text.cast("binary")), apply_redactions)[0]
    joined = joined.withColumn(
        text_column, when(plan.isNull(), text).otherwise(redacted)
    )
    return joined.select(*map(named, documents.columns))


def _classify_findings(
    documents, ownership, detectors, id_column, text_column
) -> DataFrame:
    candidates = materialize(
        _find_candidates(documents, ownership, detectors, id_column, text_column)
    )
    # Each step uses map-side aggregation, so even a very common secret costs one row per task in the final shuffle.
    repositories = candidates.select("secret", "owner", "repository").distinct()
    owners = repositories.groupBy("secret", "owner").count()
    secret_counts = owners.groupBy("secret").agg(
        count("*").alias("owners"), F.sum("count").alias("repositories")
    )

    has_multiple_owners = col("owners") > 1
    in_many_repositories = has_multiple_owners & (
        col("repositories") >= ownership.example_repositories
    )
    verdict = (
        when(
            (col("owners") >= ownership.example_owners) | in_many_repositories,
            "example",
        )
        .when(~col("looks_live"), "placeholder")
        .when(has_multiple_owners, "shared")
        .otherwise("live")
    )
    occurrences = candidates.drop("owner", "repository").distinct()
    kind = lit([detector.kind for detector in detectors])[col("detector")]
    is_tentative = lit([detector.tentative for detector in detectors])[col("detector")]
    classified = salted_lookup_join(
        occurrences, materialize(secret_counts), "secret", spread_by="key"
    ).withColumns({"verdict": verdict, "kind": kind})
    return classified.where(~is_tentative | col("verdict").isin("live", "shared"))


def _find_candidates(
    documents, ownership, detectors, id_column, text_column
) -> DataFrame:
    """Return one row per match, with offsets computed as a running sum of match and gap lengths."""
    texts = documents.select(
        row_key(id_column, text_column).alias("key"),
        named(ownership.owner_column).cast("string").alias("owner"),
        named(ownership.repository_column).cast("string").alias("repository"),
        text_of(text_column).alias("text"),
    )
    key_columns = ["key", "owner", "repository"]
    detector_matches = posexplode(
        array(*(_extract_matches(col("text"), detector) for detector in detectors))
    )
    matches = (
        texts.select(*key_columns, detector_matches.alias("detector", "matches"))
        .select(
            *key_columns, "detector", posexplode("matches").alias("number", "match")
        )
        .select(*key_columns, "detector", "number", "match.*")
        .distinct()
    )
    cumulative_window = (
        Window.partitionBy(*key_columns, "detector")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_deltas = {
        "end": col("gap") + col("length"),
        "end_byte": col("gap_bytes") + col("length_bytes"),
    }
    with_offsets = matches.withColumns(
        {
            name: F.sum(delta).over(cumulative_window)
            for name, delta in offset_deltas.items()
        }
    )
    candidates = with_offsets.where(col("secret").isNotNull()).withColumn(
        "start", col("end") - col("length")
    )
    byte_span = struct(
        (col("end_byte") - col("length_bytes")).alias("start"),
        col("end_byte").alias("end"),
    )
    return candidates.select(
        *key_columns,
        "detector",
        "start",
        "end",
        byte_span.alias("bytes"),
        "secret",
        "looks_live"
    )


def _extract_matches(text: Column, detector: Detector) -> Column:
    """Return each match's length, preceding gap length, secret hash and ``looks_live`` flag; null if nothing matches."""
    pattern = lit(detector.pattern)
    matches = arrays_zip(
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, detector.group).alias("value"),
        split(text, pattern).alias("gap"),
    )

    def summarize_match(match: Column) -> Column:
        value = match["value"]
        has_enough_distinct_chars = (
            size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
        )
        return struct(
            length(match["gap"]).alias("gap"),
            length(match["whole"]).alias("length"),
            octet_length(match["gap"]).alias("gap_bytes"),
            octet_length(match["whole"]).alias("length_bytes"),
            when(length(value) >= detector.min_length, unhex(sha2(value, 256))).alias(
                "secret"
            ),
            (has_enough_distinct_chars & ~value.rlike(_PLACEHOLDER_PATTERN)).alias(
                "looks_live"
            ),
        )

    summaries = transform(
        F.filter(matches, lambda match: match["whole"].isNotNull()), summarize_match
    )
    return when(rlike(text, pattern), summaries)
