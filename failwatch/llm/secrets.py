"""Detects credentials in text and separates copied examples from live secrets by ownership. Uses built-in functions only.

A real credential belongs to one owner, while a documentation example appears in many repositories across many owners.
Candidates are therefore hashed with SHA-256, and only the digests are stored, shuffled and counted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failwatch.llm.documents import (
    document_key,
    to_keyed_rows,
    let,
    materialize,
    text_or_empty,
)
from failwatch.operators.sifting import bloom_split


@dataclass(frozen=True)
class SecretPattern:
    """A secret regex. Its leftmost, non-overlapping matches count if ``group`` has at least ``shortest`` characters."""

    name: str
    pattern: str
    group: int = 0
    shortest: int = 1


# Always reported, regardless of ownership.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
# Reported only if the value looks live and is not widely copied.
EXTENDED_PATTERNS = (
    SecretPattern(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza)[\w-]{20,}",
    ),
    SecretPattern("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretPattern("url", r"://[^\s/:@]++:([^\s/@]++)@", 1, 6),
    SecretPattern(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]*PRIVATE KEY-----",
        1,
    ),
)
SECRET_PATTERNS = BASE_PATTERNS + EXTENDED_PATTERNS

# Keywords and character sequences that indicate a placeholder value.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|x{5}|0{8}|12345678"


@dataclass(frozen=True)
class OwnershipConfig:
    """Ownership columns of a document, and the thresholds for classifying a value as an example.

    A null owner or repository counts as one distinct value. Without a ``repository`` column, each distinct text counts
    as a repository, so mirrors of one leaked file do not cause its credential to be classified as an example.
    """

    owner: str = "source"
    repository: str | None = None
    example_owners: int = 3
    example_repositories: int = 5


def scan(docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each document, with findings sorted by start, then ``SECRET_PATTERNS`` order.

    A finding has the ``start`` and exclusive ``end`` of the full match in code points, its ``kind``, the number of
    distinct ``owners`` and ``repositories`` its value appears in, and a ``verdict``:

    - ``example``: found across many owners and repositories;
    - ``weak``: a placeholder, or too simple to be a generated credential;
    - ``live``: neither of the above, with a single owner; ``shared``: the same, but with several owners.

    Null and empty texts have no findings. Rows with null or duplicate ids each get their own output row. Empty input
    returns no rows. Columns other than the id, the text and those named in ``ownership`` are ignored.
    """
    matches = _extract_matches(docs, ownership)
    fields = ("start", "end", "kind", "verdict", "owners", "repositories")
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "rank", F.struct(*fields).alias("finding")))
    )
    findings = (
        _build_findings(matches, ownership)
        .groupBy("row")
        .agg(sorted_findings["finding"].alias("findings"))
    )
    findings_or_empty = F.coalesce("findings", F.array()).alias("findings")
    return matches.join(findings, "row", "left").select("key.doc_id", findings_or_empty)


def redact(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    marker: str = "[SECRET]",
) -> DataFrame:
    """Return all rows of ``docs``, replacing each ``scan`` finding or group of overlapping findings with one marker.

    Other texts, including nulls, are unchanged. A numeric ``n_chars`` column is updated where the text changed.
    """
    findings = (
        _build_findings(_extract_matches(docs, ownership), ownership)
        .select("key", "first_byte", "end_byte")
        .distinct()
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("first_byte", "end_byte")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = findings.withColumn(
        "from", F.coalesce(F.max("end_byte").over(preceding_window), F.lit(0))
    )
    gap = F.when(
        F.col("first_byte") >= F.col("from"),
        F.struct("from", F.col("first_byte").alias("to")),
    )
    sorted_gaps = F.sort_array(F.collect_list(gap))
    edits = materialize(
        gaps.groupBy("key").agg(
            sorted_gaps.alias("gaps"), F.max("end_byte").alias("tail")
        )
    )

    def redact_text(text: Column) -> Column:
        # Byte offsets are looked up in constant time, while code point offsets would rescan the text for every gap.
        retained_spans = F.array_append(
            "gaps", F.struct(F.col("tail").alias("from"), F.length(text).alias("to"))
        )
        segments = F.transform(
            retained_spans,
            lambda span: F.substring(text, span["from"] + 1, span["to"] - span["from"]),
        )
        return F.array_join(segments.cast("array<string>"), marker)

    doc = F.col("doc").withField(
        "text", let(F.col("doc.text").cast("binary"), redact_text)
    )
    if (count_type := dict(docs.dtypes).get("n_chars")) in ("int", "bigint"):
        doc = let(
            doc,
            lambda redacted: redacted.withField(
                "n_chars", F.length(redacted["text"]).cast(count_type)
            ),
        )
    candidate_docs, clean_docs = bloom_split(to_keyed_rows(docs), edits, "key")
    output_columns = F.inline(
        F.array(F.when(F.col("gaps").isNull(), F.col("doc")).otherwise(doc))
    )
    return clean_docs.select("doc.*").union(
        candidate_docs.join(edits, "key", "left").select(output_columns)
    )


def _extract_matches(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Scan the texts in a single pass, storing each match's offset from the previous match and no plaintext."""
    repository = (
        F.col(ownership.repository) if ownership.repository else text_or_empty()
    )
    return materialize(
        docs.select(
            document_key(),
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64(ownership.owner).alias("owner"),
            F.xxhash64(repository).alias("repository"),
            F.concat(
                *(
                    _match_pattern(secret_pattern, rank)
                    for rank, secret_pattern in enumerate(SECRET_PATTERNS)
                )
            ).alias("matches"),
        )
    )


def _match_pattern(secret_pattern: SecretPattern, rank: int) -> Column:
    def build_match_struct(match: Column, gap: Column) -> Column:
        value = (
            F.regexp_extract(match, secret_pattern.pattern, secret_pattern.group)
            if secret_pattern.group
            else match
        )
        return F.struct(
            F.lit(rank).alias("rank"),
            F.length(match).alias("chars"),
            F.octet_length(match).alias("bytes"),
            F.length(gap).alias("chars_before"),
            F.octet_length(gap).alias("bytes_before"),
            F.when(
                F.length(value) >= secret_pattern.shortest, F.unhex(F.sha2(value, 256))
            ).alias("digest"),
            _is_plausible_secret(value).alias("looks_live"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(
            F.split(text_or_empty(), secret_pattern.pattern), 1, F.size(matches)
        )
        return F.zip_with(
            matches,
            F.when(F.size(matches) > 0, gaps).otherwise(matches),
            build_match_struct,
        )

    return let(
        F.regexp_extract_all(text_or_empty(), F.lit(secret_pattern.pattern), 0),
        locate_matches,
    )


def _is_plausible_secret(value: Column) -> Column:
    n_char_classes = sum(
        value.rlike(char_class).cast("int")
        for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return (
        (F.length(value) >= 8)
        & (n_char_classes >= 2)
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _build_findings(matches: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return one row per reported span."""
    exploded = matches.select(
        "*", F.posexplode("matches").alias("number", "match")
    ).select("*", "match.*")
    cumulative_window = (
        Window.partitionBy("row", "rank")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = (
        F.sum(F.col("chars_before") + F.col("chars"))
        .over(cumulative_window)
        .cast("int")
    )
    end_byte = (
        F.sum(F.col("bytes_before") + F.col("bytes"))
        .over(cumulative_window)
        .cast("int")
    )
    spans = exploded.select(
        "row",
        "key",
        "rank",
        "digest",
        F.lit([secret_pattern.name for secret_pattern in SECRET_PATTERNS])[
            F.col("rank")
        ].alias("kind"),
        (end - F.col("chars")).alias("start"),
        end.alias("end"),
        (end_byte - F.col("bytes")).alias("first_byte"),
        end_byte.alias("end_byte"),
    )
    classified = spans.join(
        materialize(
            _classify_candidates(exploded.filter("digest is not null"), ownership)
        ),
        "digest",
    )
    return classified.filter(
        (F.col("rank") < len(BASE_PATTERNS)) | F.col("verdict").isin("live", "shared")
    )


def _classify_candidates(
    candidates: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """Assign a verdict to each digest. Distinct counts first shuffle by digest and owner or repository, avoiding skew."""
    ownership_counts = candidates.groupBy("digest", "looks_live").agg(
        F.count_distinct("owner").alias("owners"),
        F.count_distinct("repository").alias("repositories"),
    )
    owners = F.col("owners")
    repositories = F.col("repositories")
    verdict = (
        F.when(
            (owners >= ownership.example_owners)
            & (repositories >= ownership.example_repositories),
            "example",
        )
        .when(~F.col("looks_live"), "weak")
        .when(owners == 1, "live")
        .otherwise("shared")
    )
    return ownership_counts.select(
        "digest", "owners", "repositories", verdict.alias("verdict")
    )
