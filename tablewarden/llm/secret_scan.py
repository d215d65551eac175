"""Detect credentials in text and distinguish leaked secrets from copied examples.

A key found under many owners comes from documentation or a template. A high-entropy key with a
single owner, regardless of how many of their repositories contain it, is probably real and needs
to be rotated. Only candidate hashes are shuffled or stored, never the plaintext.
"""

import hashlib
import re
from collections import Counter
from dataclasses import dataclass
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tablewarden.llm.arrays import to_struct_array
from tablewarden.llm.frames import (
    with_batch_columns,
    left_join_null_safe,
    staging_workspace,
)
from tablewarden.operators.skew import skew_join
from tablewarden.storage.scratch import checkpoint


@dataclass(frozen=True)
class Detector:
    """A credential detector. The last group of `pattern` is the secret, if it meets `min_length`.

    Findings from a `base` detector are always reported and span the whole match, so an assignment
    starts at its keyword. Other detectors produce more false positives, so their findings are only
    reported when classified as live or shared, and span only the secret.
    """

    kind: str
    pattern: str
    min_length: int = 1
    base: bool = False


# Credential patterns. Their order breaks ties between findings with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        base=True,
    ),
    Detector("access", r"(AKIA[A-Z0-9]{16,})", base=True),
    Detector("hex", r"([0-9a-f]{24,})", base=True),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/][A-Za-z0-9+/=\s]{62,}[A-Za-z0-9+/=])",
    ),
    Detector("web_token", r"\b(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,})"),
    Detector(
        "prefixed", r"\b((?:gh[opsur]_|glpat-|xox[abprs]-|sk_live_|sk-|AIza)[\w-]{20,})"
    ),
    Detector("url_password", r"://[\w.%+-]+:([^\s:/@]{6,})@"),
    Detector("opaque", r"([A-Za-z0-9+]{32,}={0,2})"),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)

# Substrings commonly found in placeholder values.
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|changeme|placeholder|your|dummy|xxxx|123456", re.I
)
_MIN_BITS_PER_CHARACTER = 2.5

_CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "detector": pa.int32(),
        "end": pa.int64(),
        "secret_hash": pa.string(),
        "looks_random": pa.bool_(),
        "secret_start": pa.int64(),
    }
)
_CANDIDATES_SCHEMA = (
    "candidates array<struct<start: bigint, detector: int, end: bigint, secret_hash: string, "
    "looks_random: boolean, secret_start: bigint>>"
)


def classify_secrets(
    documents: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return one row per candidate secret, classified using its owner and repository counts.

    The output columns are `doc_id`, `kind`, `start`, `end`, `secret_hash` (SHA-256), `n_owners`,
    `n_repositories` and `verdict`. `owner` and `repository` are column names; by default, each
    document is treated as a repository owned by its source. The first matching verdict is used:

    * `example`: found under at least `example_owners` owners, or under multiple owners and in at
      least `example_repositories` repositories;
    * `placeholder`: fails the randomness check;
    * `shared`: found under multiple owners;
    * `live`: specific to one owner.

    Null or empty text yields no candidates. Null owners and repositories are not counted. Duplicate
    rows count once. Other columns are ignored.
    """
    input_df = documents.select(
        "doc_id", "text", col(owner).alias("owner"), col(repository).alias("repository")
    )
    scanned_df = with_batch_columns(input_df, _find_candidates, _CANDIDATES_SCHEMA)
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners >= example_owners) | (n_owners > 1) & (
        n_repositories >= example_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(~col("looks_random"), "placeholder")
        .when(n_owners > 1, "shared")
        .otherwise("live")
    )
    with staging_workspace(documents.sparkSession) as stage:
        candidates_df = stage(
            scanned_df.select("doc_id", "owner", "repository", inline("candidates"))
        )
        ownership_df = candidates_df.groupBy("secret_hash").agg(
            count_distinct("owner").alias("n_owners"),
            count_distinct("repository").alias("n_repositories"),
        )
        occurrences_df = candidates_df.drop("owner", "repository").distinct()
        classified_df = skew_join(occurrences_df, ownership_df, ["secret_hash"]).select(
            "doc_id",
            _detector_kinds()[col("detector")].alias("kind"),
            *("start", "end", "secret_hash", n_owners, n_repositories),
            verdict.alias("verdict"),
        )
        return checkpoint(stage(classified_df))


def scan_secrets(documents: DataFrame, **classify_options) -> DataFrame:
    """Add a `secrets` column with all base findings, plus any others that are live or shared.

    See `classify_secrets` for the options and each finding's fields. Findings are sorted by start
    offset, then by kind in `DETECTORS` order. Null text or text without findings gets an empty list.
    Rows with the same `doc_id`, including null, are treated as one document and get the same list.
    Existing columns are preserved unless named `secrets`.
    """
    classified_df = classify_secrets(documents, **classify_options)
    reported_df = classified_df.where(
        col("kind").isin(*BASE_KINDS) | col("verdict").isin("live", "shared")
    )
    secret = struct(*classified_df.drop("doc_id").columns).alias("secret")
    sort_struct = struct(
        "start", array_position(_detector_kinds(), col("kind")).alias("rank"), secret
    )
    secrets_df = reported_df.groupBy("doc_id").agg(
        sort_array(collect_list(sort_struct))["secret"].alias("secrets")
    )
    joined_df = left_join_null_safe(documents, secrets_df, {"doc_id": col("doc_id")})
    return joined_df.withColumn("secrets", coalesce("secrets", array()))


def _detector_kinds() -> Column:
    return lit([detector.kind for detector in DETECTORS])


def _find_candidates(texts: pa.Array) -> pa.StructArray:
    candidates = [[] for _ in range(len(texts))]
    for detector_idx, detector in enumerate(DETECTORS):
        # Prefilter with Arrow: it rejects non-matching texts 10x faster, but returns no offsets.
        matching_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.pattern)
        )
        for row in matching_rows.to_pylist():
            text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
            candidates[row] += _detect(detector_idx, text, candidates[row])
    return to_struct_array(candidates=pa.array(candidates, pa.list_(_CANDIDATE_TYPE)))


def _detect(detector_idx: int, text: str, prior_candidates: list[tuple]) -> list[tuple]:
    """Run one detector. Non-base detectors skip overlaps with the secrets in `prior_candidates`."""
    detector = DETECTORS[detector_idx]
    secret_mask = bytearray(len(text))
    candidates = []
    for _, _, end, *_, start in () if detector.base else prior_candidates:
        secret_mask[start:end] = b"\1" * (end - start)
    for match in re.finditer(detector.pattern, text, re.ASCII):
        start, end = match.span(match.re.groups)
        if end - start >= detector.min_length and secret_mask.find(1, start, end) < 0:
            secret = text[start:end]
            digest = hashlib.sha256(secret.encode()).hexdigest()
            span_start = match.start() if detector.base else start
            candidates.append(
                (span_start, detector_idx, end, digest, _looks_random(secret), start)
            )
    return candidates


def _looks_random(secret: str) -> bool:
    char_probs = [count / len(secret) for count in Counter(secret).values()]
    return (
        -sum(p * log2(p) for p in char_probs) >= _MIN_BITS_PER_CHARACTER
        and any(map(str.isdigit, secret))
        and any(map(str.isalpha, secret))
        and not _PLACEHOLDER_PATTERN.search(secret)
    )
