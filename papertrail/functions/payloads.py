"""Decoding of landed file-API responses and tokenizing of dependency manifests.

All of it is built from JVM expressions (``from_json``, ``try_to_binary``, regular
expressions and higher-order array functions), so manifests are parsed inside
whole-stage code generation without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from papertrail.functions.patterns import (
    B64_NOISE,
    DEP_NAME,
    FRAMEWORKS,
    PEP_ARRAY,
    PEP_ITEM,
    PEP_NAME,
    AFTER_FIRST_LINE,
    POETRY_HEADER,
    POETRY_KEY,
    REQ_TOKEN,
    SECTION_BREAK,
    REQUIREMENTS_PATH,
)

PAYLOAD_SCHEMA = "content string, encoding string"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_file_payload(body: Column | str) -> Column:
    """Text of a file-API response.

    Takes ``content`` and ``encoding`` from the JSON body. Base64 content is cleaned of
    characters outside the alphabet (line wraps) and decoded; bytes that are not valid
    UTF-8 give NULL, and a byte-order mark stays. Padding inside the text or surplus
    padding gives NULL; a missing final padding is tolerated. Any other or missing encoding passes
    the content through. A NULL body, unparseable JSON or missing content give NULL.
    """
    payload = F.from_json(_col(body), PAYLOAD_SCHEMA)
    content, encoding = payload["content"], payload["encoding"]
    raw = F.try_to_binary(F.regexp_replace(content, B64_NOISE, ""), F.lit("base64"))
    decoded = F.try_validate_utf8(raw.cast("string"))
    return F.when(encoding == "base64", decoded).otherwise(content)


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def requirement_tokens(text: Column | str) -> Column:
    """Raw tokens of a requirements file, as an array.

    Each ``\\n``-separated line is cut before its first ``#``, ``<``, ``=`` or ``>`` and
    kept when non-empty; no trimming or case folding, so ``torch >= 1`` gives ``"torch "``
    and a carriage return or byte-order mark stays.
    """
    cut = F.transform(_lines(_col(text)), lambda line: F.regexp_extract(line, REQ_TOKEN, 0))
    return F.filter(cut, lambda t: F.length(t) > 0)


def requirement_names(text: Column | str) -> Column:
    """Lower-cased package names of a requirements file, as an array.

    A line gives a name when it holds only optional white space or a byte-order mark,
    the name, optional white space and then the end or one of ``[(;@#<=>!~``. Option,
    ``-r``, VCS, comment and blank lines give nothing.
    """
    names = F.transform(
        _lines(_col(text)), lambda line: F.lower(F.regexp_extract(line, DEP_NAME, 1))
    )
    return F.filter(names, lambda n: n != "")


def pyproject_names(text: Column | str, lower: bool = False) -> Column:
    """Dependency names of a pyproject file, as an array, case kept unless ``lower``.

    Names come from the keys of each ``[tool.poetry.dependencies]`` table, from its
    header line to the next line starting with ``[`` (without ``python``), then from the quoted items of a top-level PEP 621 ``dependencies``
    array (comments skipped, leading name of each item). Sections that are absent give
    nothing. Dotted sub-tables and inline tables spanning lines are not understood.
    """
    c = _col(text)
    pieces = F.split(F.concat(F.lit("\n"), c), SECTION_BREAK)
    tables = F.filter(pieces, lambda p: p.startswith(POETRY_HEADER))
    bodies = F.transform(tables, lambda p: F.regexp_extract(p, AFTER_FIRST_LINE, 1))
    keys = F.flatten(F.transform(bodies, lambda b: F.regexp_extract_all(b, F.lit(POETRY_KEY), 1)))
    poetry = F.filter(keys, lambda n: (n != "") & (n != "python"))
    array_body = F.regexp_extract(c, PEP_ARRAY, 1)
    items = F.filter(
        F.regexp_extract_all(array_body, F.lit(PEP_ITEM), 0), lambda i: ~i.startswith("#")
    )
    pep = F.filter(F.transform(items, lambda i: F.regexp_extract(i, PEP_NAME, 1)), lambda n: n != "")
    names = F.concat(poetry, pep)
    return F.transform(names, F.lower) if lower else names


def manifest_tokens(path: Column | str, text: Column | str) -> Column:
    """Raw dependency tokens of a root manifest: requirements tokens or pyproject names."""
    p, t = _col(path), _col(text)
    return F.when(p == REQUIREMENTS_PATH, requirement_tokens(t)).otherwise(pyproject_names(t))


def manifest_names(path: Column | str, text: Column | str) -> Column:
    """Normalized package names of a root manifest (lower-cased, versions removed)."""
    p, t = _col(path), _col(text)
    return F.when(p == REQUIREMENTS_PATH, requirement_names(t)).otherwise(
        pyproject_names(t, lower=True)
    )


def framework_array() -> Column:
    """The framework names as an array literal."""
    return F.array(*[F.lit(f) for f in FRAMEWORKS])


def frameworks_used(tokens: Column | str) -> Column:
    """Distinct framework names that occur exactly among the tokens, as an array."""
    return F.array_intersect(_col(tokens), framework_array())
