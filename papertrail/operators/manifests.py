"""Dependency manifests: choosing each repository's manifest and extracting its tokens.

Landed file responses are decoded and tokenized once per repository, then joined to
the link pairs, so a repository linked by many papers is parsed once. Where the wanted
repositories are known, files of others are dropped before they are decoded. Tokens travel
as an array on the one manifest row per key and are exploded after the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.functions import (
    decode_file_payload,
    manifest_names,
    manifest_tokens,
    pyproject_names,
    requirement_names,
    requirement_tokens,
)
from papertrail.functions.patterns import MANIFEST_PATHS, PYPROJECT_PATH, REQUIREMENTS_PATH
from papertrail.sources.fs import stored


def decoded_files(repo_file: DataFrame, root_only: bool = False) -> DataFrame:
    """Text of each landed response: ``name``, ``path``, ``text``.

    With ``root_only`` the path filter is applied before decoding and reaches the
    Parquet scan, so deeper files are never read.
    """
    files = repo_file.where(F.col("path").isin(*MANIFEST_PATHS)) if root_only else repo_file
    return files.select("name", "path", decode_file_payload("body").alias("text"))


def readable_manifests(repo_file: DataFrame) -> DataFrame:
    """Root manifests whose text could be decoded: ``name``, ``path``, ``text``."""
    return decoded_files(repo_file, root_only=True).where(F.col("text").isNotNull())


def chosen_manifests(repo_file: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Each repository's manifest: root ``requirements.txt`` when readable, even empty,
    else root ``pyproject.toml`` when readable. One row per ``name``.

    With ``keys`` (a ``repo_key`` column) only these repositories are looked at. Their files are joined as
    they landed, so nothing else is decoded, and the choice is made by an aggregation: a filter on the
    decoded text would be moved below the join and decode every file.
    """
    files = repo_file.where(F.col("path").isin(*MANIFEST_PATHS))
    if keys is not None:
        files = files.join(keys.select(F.col("repo_key").alias("name")).distinct(), "name", "left_semi")
    texts = files.select("name", "path", decode_file_payload("body").alias("text"))
    of = {path: F.max(F.when(F.col("path") == path, F.col("text"))) for path in MANIFEST_PATHS}
    found = texts.groupBy("name").agg(of[REQUIREMENTS_PATH].alias("requirements"), of[PYPROJECT_PATH].alias("pyproject"))
    path = F.when(F.col("requirements").isNotNull(), REQUIREMENTS_PATH).otherwise(PYPROJECT_PATH)
    return found.select("name", path.alias("path"), F.coalesce("requirements", "pyproject").alias("text")).where("text IS NOT NULL")


def resolve_manifest(keys: DataFrame, repo_file: DataFrame) -> DataFrame:
    """Manifest of each distinct repository key: ``repo_key``, ``path``, ``text``.

    Keys without a readable root manifest drop out; names match keys exactly.
    """
    return chosen_manifests(repo_file, keys).withColumnRenamed("name", "repo_key")


def manifest_token_arrays(repo_file: DataFrame, normalize: bool = False, keys: DataFrame | None = None) -> DataFrame:
    """Per repository with a manifest: ``repo_key``, ``path``, ``tokens`` (array).

    Raw tokens by default (requirements lines cut at the first version sign, pyproject
    names as written); normalized package names with ``normalize``. With ``keys`` only these
    repositories are looked at.
    """
    fn = manifest_names if normalize else manifest_tokens
    return chosen_manifests(repo_file, keys).select(
        F.col("name").alias("repo_key"), "path", fn("path", "text").alias("tokens")
    )


def requirements_deps(repo_file: DataFrame, normalize: bool = False) -> DataFrame:
    """Tokens of every readable root requirements file: ``name``, ``repo_dep``.

    One row per kept line, repeats included. ``normalize`` gives lower-cased package
    names and drops lines without one.
    """
    files = readable_manifests(repo_file).where(F.col("path") == REQUIREMENTS_PATH)
    tokens = requirement_names("text") if normalize else requirement_tokens("text")
    return files.select("name", F.explode(tokens).alias("repo_dep"))


def pyproject_deps(repo_file: DataFrame, normalize: bool = False) -> DataFrame:
    """Dependency names of every readable root pyproject file: ``name``, ``repo_dep``."""
    files = readable_manifests(repo_file).where(F.col("path") == PYPROJECT_PATH)
    return files.select("name", F.explode(pyproject_names("text", lower=normalize)).alias("repo_dep"))


def extract_dependencies(pairs: DataFrame, repo_file: DataFrame, normalize: bool = False) -> DataFrame:
    """Dependency rows: one per pair with a manifest and per token occurrence.

    ``pairs`` needs ``paper_url``, ``repo_url`` and ``repo_key``. Pairs with a NULL key
    or no manifest give nothing; an empty requirements file gives nothing and does
    not fall back to pyproject. Output: ``paper_url``, ``repo_url``, ``repo_dep``.
    The tokens are stored first: both join inputs are plain shuffles then, so adaptive execution can
    split the partition of a repository linked by a large share of the pairs.
    """
    keyed = pairs.select("paper_url", "repo_url", "repo_key").where(F.col("repo_key").isNotNull())
    tokens = stored(manifest_token_arrays(repo_file, normalize, keyed).select("repo_key", "tokens"), "tokens")
    return keyed.join(tokens, "repo_key").select("paper_url", "repo_url", F.explode("tokens").alias("repo_dep"))
