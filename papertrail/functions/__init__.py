"""Column expressions: dates, URLs, payload decoding and manifest tokenizers."""

from papertrail.functions.dates import (
    month_of_date,
    month_of_timestamp,
    parse_date,
    utc_date,
    utc_midnight,
    utc_month_date,
    utc_year,
)
from papertrail.functions.measures import safe_ratio
from papertrail.functions.patterns import FRAMEWORKS, GITHUB_PREFIX, MANIFEST_PATHS
from papertrail.functions.payloads import (
    decode_file_payload,
    framework_array,
    frameworks_used,
    manifest_names,
    manifest_tokens,
    pyproject_names,
    requirement_names,
    requirement_tokens,
)
from papertrail.functions.urls import (
    canonical_repo_key,
    github_owner,
    is_github_link,
    key_owner,
    repo_key,
    url_host,
    url_owner,
)

__all__ = [
    "canonical_repo_key",
    "FRAMEWORKS",
    "GITHUB_PREFIX",
    "MANIFEST_PATHS",
    "decode_file_payload",
    "framework_array",
    "frameworks_used",
    "github_owner",
    "is_github_link",
    "key_owner",
    "manifest_names",
    "manifest_tokens",
    "month_of_date",
    "month_of_timestamp",
    "parse_date",
    "pyproject_names",
    "repo_key",
    "requirement_names",
    "requirement_tokens",
    "safe_ratio",
    "url_host",
    "url_owner",
    "utc_date",
    "utc_midnight",
    "utc_month_date",
    "utc_year",
]

