"""Column functions over repository URLs.

URLs are split on ``/`` and indexed with ``get``, which yields NULL for a missing
segment instead of failing the query under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from papertrail.functions.patterns import GITHUB_PREFIX


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_github_link(url: Column | str) -> Column:
    """True when the URL starts with exactly ``https://github.com/`` (case-sensitive)."""
    return _col(url).startswith(GITHUB_PREFIX)


def url_field(url: Column | str, index: int) -> Column:
    """Zero-based ``/``-separated field of a URL, NULL when there are too few fields."""
    return F.get(F.split(_col(url), "/"), index)


def url_host(url: Column | str) -> Column:
    """Third ``/``-separated field: the host of ``scheme://host/...``."""
    return url_field(url, 2)


def url_owner(url: Column | str) -> Column:
    """Fourth ``/``-separated field: the account in ``https://host/OWNER/...``, any host."""
    return url_field(url, 3)


def repo_key(url: Column | str) -> Column:
    """``OWNER/REPO`` of a GitHub link, as written.

    The first two segments after the GitHub prefix, joined by ``/``. Deeper paths are
    dropped; ``.git``, query strings, trailing characters and letter case stay. NULL for
    other hosts and for links without a second segment.
    """
    c = _col(url)
    parts = F.split(c, "/")
    owner, repo = F.get(parts, 3), F.get(parts, 4)
    return F.when(is_github_link(c) & repo.isNotNull(), F.concat(owner, F.lit("/"), repo))


def github_owner(url: Column | str) -> Column:
    """Owner segment of a GitHub link when it is non-empty, else NULL."""
    c = _col(url)
    owner = url_field(c, 3)
    return F.when(is_github_link(c) & (owner != ""), owner)


def key_owner(key: Column | str) -> Column:
    """Text of a repository key before its first ``/``."""
    return F.substring_index(_col(key), "/", 1)


def canonical_repo_key(key: Column | str) -> Column:
    """A repository key reduced to the spelling-independent form ``owner/repo``.

    Drops a query string or fragment and surrounding white space, lower-cases, then
    drops a trailing ``/`` and a ``.git`` suffix. Used only to find links whose exact key
    misses a repository that differs in spelling; matching itself stays exact.
    """
    c = F.lower(F.trim(F.regexp_replace(_col(key), r"[?#].*$", "")))
    return F.regexp_replace(c, r"(\.git)?/?$", "")
