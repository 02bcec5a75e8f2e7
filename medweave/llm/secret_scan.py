"""Detect credentials in a corpus, using owner counts to distinguish leaks from copied examples.

A tutorial key appears under many unrelated owners, while a leaked key appears under one, however often it repeats.
Candidates are hashed at extraction, and distinct repositories and owners are counted per hash across the corpus.
Secrets are never shuffled or stored in plaintext. All processing runs in the JVM.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.functions.generic import let
from medweave.functions.text import sha256
from medweave.llm.corpus import document_key, text_or_empty, left_join_by_key
from medweave.llm.spans import find_matches, redact
from medweave.operators.skew import skew_join
from medweave.sources.scratch import materialize


class SecretDetector(NamedTuple):
    """A regex whose match is a candidate if the secret captured by ``group`` has at least ``min_length`` characters."""

    pattern: str
    min_length: int = 0
    group: int = 0
    needs: str = (
        ""  # Every match contains this substring, so texts without it are skipped.
    )


# Matches from these detectors are always reported.
BASE_DETECTORS = {
    "assign": SecretDetector(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        group=2,
    ),
    "access": SecretDetector("AKIA[A-Z0-9]+", 18, needs="AKIA"),
    "hex": SecretDetector("[0-9a-f]{16,}"),
}

# Published token formats and generic random-key patterns. Matches are reported only if they may be in use.
ADDED_DETECTORS = {
    "vendor_token": SecretDetector(
        r"(?<!\w)(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|npm_|hf_)[\w-]{20,}"
    ),
    "web_token": SecretDetector(
        r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", needs="eyJ"
    ),
    "bearer": SecretDetector(r"Bearer\x20+([\w+/.=-]+)", 20, group=1, needs="Bearer "),
    "url_password": SecretDetector(
        r"://[^\s:/@]++:([^\s/@]++)@", 6, group=1, needs="://"
    ),
    "private_key": SecretDetector(
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]{0,20}PRIVATE KEY-----",
        32,
        group=1,
        needs="PRIVATE KEY",
    ),
    "random_string": SecretDetector(
        r"(?<![\w+/])(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])[A-Za-z0-9+/]{32,}={0,2}"
    ),
}

# Common placeholders used instead of a real secret.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|x{6}|0{8}|12345678"
)

EXAMPLE_MIN_OWNERS = 5
EXAMPLE_MIN_REPOSITORIES = 25


def _looks_live(secret: Column) -> Column:
    """Return whether a secret looks generated: many distinct characters, mixed character types and no placeholder."""
    n_distinct_chars = F.size(F.array_distinct(F.split(secret, "")))
    is_diverse = n_distinct_chars >= F.least(F.length(secret) * 0.4, F.lit(10))
    return (
        is_diverse
        & secret.rlike("[0-9]|[a-z][A-Z]|[^\\w.-]")
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
    )


def _match_candidates(text: Column, kind: str, detector: SecretDetector) -> Column:
    def parse_match(match: Column) -> Column:
        def build_candidate(secret: Column) -> Column:
            candidate = F.struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                F.lit(kind).alias("kind"),
                sha256(secret).alias("secret_sha256"),
                _looks_live(secret).alias("looks_live"),
            )
            return F.when(F.length(secret) >= detector.min_length, candidate)

        if not detector.group:
            return build_candidate(match["value"])
        return let(
            F.regexp_extract(match["value"], detector.pattern, detector.group),
            build_candidate,
        )

    return F.array_compact(
        F.transform(
            find_matches(text, detector.pattern, text.contains(detector.needs)),
            parse_match,
        )
    )


def find_secret_candidates(
    docs: DataFrame, owner: Column, repository: Column
) -> DataFrame:
    """Return one row per candidate secret.

    The columns are the document ``key``, ``owner``, ``repository``, the span, ``secret_sha256`` and ``looks_live``.
    """
    detectors = BASE_DETECTORS | ADDED_DETECTORS
    candidates = F.concat(
        *(
            _match_candidates(text_or_empty(), kind, detector)
            for kind, detector in detectors.items()
        )
    )
    keyed_docs = docs.select(
        document_key().alias("key"),
        owner.alias("owner"),
        repository.alias("repository"),
        "text",
    )
    return keyed_docs.select("key", "owner", "repository", F.inline(candidates))


def classify_secrets(
    candidates: DataFrame,
    example_min_owners: int = EXAMPLE_MIN_OWNERS,
    example_min_repositories: int = EXAMPLE_MIN_REPOSITORIES,
) -> DataFrame:
    """Return ``(secret_sha256, n_repositories, n_owners, verdict)`` for each distinct secret.

    The verdict is the first that applies: ``example`` (at least ``example_min_owners`` owners, or multiple owners
    across at least ``example_min_repositories`` repositories), ``placeholder`` (does not look generated),
    ``shared`` (a few owners, e.g. after a fork) or ``live`` (one owner). Counts are aggregated by repository and
    then by owner, so a common secret does not become a hot key.
    """
    repositories = candidates.select(
        "secret_sha256", "looks_live", "owner", "repository"
    ).distinct()
    owners = repositories.groupBy("secret_sha256", "looks_live", "owner").count()
    counts = owners.groupBy("secret_sha256", "looks_live").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    has_multiple_owners = F.col("n_owners") > 1
    is_example = (F.col("n_owners") >= example_min_owners) | (
        has_multiple_owners & (F.col("n_repositories") >= example_min_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("looks_live"), "placeholder")
        .when(has_multiple_owners, "shared")
    )
    return counts.withColumn("verdict", verdict.otherwise("live")).drop("looks_live")


def scan_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    example_min_owners: int = EXAMPLE_MIN_OWNERS,
    example_min_repositories: int = EXAMPLE_MIN_REPOSITORIES,
) -> DataFrame:
    """Add the columns ``secrets`` and ``redacted_text``, overwriting any existing columns with those names.

    ``secrets`` is an array of ``(start, end, kind, secret_sha256, n_repositories, n_owners, verdict)`` sorted by
    start. It includes every base detector match, plus any other match that is ``live`` or ``shared``. Only spans
    with those two verdicts are redacted, so examples in documentation are preserved.

    Null and empty texts have no secrets and are left unchanged. Texts are never truncated. All null owners count
    as one owner, and an owner's null repositories count as one repository. Duplicate rows get the same result and
    do not inflate the counts. Empty input produces empty output.
    """
    candidates = materialize(find_secret_candidates(docs, owner, repository))
    verdicts = classify_secrets(
        candidates, example_min_owners, example_min_repositories
    )
    classified = skew_join(candidates, verdicts, "secret_sha256")
    reported = classified.filter(
        F.col("kind").isin(*BASE_DETECTORS) | _may_be_in_use(F.col("verdict"))
    )
    finding = F.struct("start", "end", "kind", *verdicts.columns)
    findings = reported.groupBy("key").agg(
        F.sort_array(F.collect_set(finding)).alias("secrets")
    )
    scanned = left_join_by_key(docs, document_key(), findings).withColumn(
        "secrets", F.coalesce("secrets", F.array())
    )
    spans_to_redact = F.filter(
        "secrets", lambda secret: _may_be_in_use(secret["verdict"])
    )
    return scanned.withColumn(
        "redacted_text",
        let(spans_to_redact, lambda spans: redact(F.col("text"), spans)),
    )


def _may_be_in_use(verdict: Column) -> Column:
    return verdict.isin("live", "shared")
