"""DuckDB expressions shared by the oracle SQL of the queries.

The oracle SQL states what a query returns in plain SQL over the raw tables
(registered as views ``paper_dump``, ``link_dump``, ``repo_file``, ``gh_archive``), so
tests can compare the Spark plans with an independent engine. DuckDB lists are
one-based and its regular expressions are RE2, hence small differences in spelling.
"""

# Parsed date of the raw ``date`` text (see functions.dates.parse_date), spelled out
# field by field so that it does not lean on either engine's date-cast leniency.
DATE_RE = r"(?s)^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T\s].*)?$"

PARSED_DATE = (
    "CASE WHEN regexp_extract(date, '{re}', 1) <> '' THEN try_cast("
    "regexp_extract(date, '{re}', 1) || '-' || "
    "lpad(coalesce(nullif(regexp_extract(date, '{re}', 2), ''), '1'), 2, '0') || '-' || "
    "lpad(coalesce(nullif(regexp_extract(date, '{re}', 3), ''), '1'), 2, '0') AS DATE) END"
).format(re=DATE_RE)


def repo_key_sql(url: str) -> str:
    """DuckDB expression of the GitHub repository key of a URL column."""
    return (
        f"CASE WHEN starts_with({url}, 'https://github.com/') AND len(string_split({url}, '/')) >= 5 "
        f"THEN string_split({url}, '/')[4] || '/' || string_split({url}, '/')[5] END"
    )


REPO_KEY = repo_key_sql("repo_url")

# The paper table: declared columns with the parsed date.
PAPER = f"""(SELECT paper_url, arxiv_id, title, abstract, url_abs, url_pdf, proceeding,
       {PARSED_DATE} AS date FROM paper_dump)"""

# Recent pairs: paper rows dated 2023-01-01 or later joined to their GitHub link rows.
RECENT_PAIRS = f"""(SELECT p.paper_url, p.date, l.repo_url, {repo_key_sql('l.repo_url')} AS repo_key
  FROM {PAPER} p JOIN link_dump l ON p.paper_url = l.paper_url
  WHERE p.date >= DATE '2023-01-01' AND starts_with(l.repo_url, 'https://github.com/'))"""

# Distinct non-NULL keys of recent pairs.
RECENT_KEYS = f"(SELECT DISTINCT repo_key FROM {RECENT_PAIRS} WHERE repo_key IS NOT NULL)"

# Distinct non-NULL keys of GitHub link rows.
LINKED_KEYS = f"""(SELECT DISTINCT {REPO_KEY} AS repo_key FROM link_dump
  WHERE {REPO_KEY} IS NOT NULL)"""

# Push rows with the fields the activity queries use.
PUSHES = """(SELECT id, repo.name AS name, created_at, actor.id AS actor_id, event_date
  FROM gh_archive WHERE type = 'PushEvent')"""

# UTC month start of created_at, as a timestamp with time zone.
PUSH_MONTH = "date_trunc('month', timezone('UTC', created_at)) AT TIME ZONE 'UTC'"

def decoded_sql(files: str = "repo_file", keys: str = "name, path") -> str:
    """Text of each landed response (see functions.payloads.decode_file_payload), with some of its columns."""
    return f"""(SELECT {keys},
  CASE WHEN body IS NULL OR NOT json_valid(body) THEN NULL
       WHEN json_extract_string(body, '$.encoding') = 'base64'
       THEN try(decode(from_base64(regexp_replace(json_extract_string(body, '$.content'),
                                                  '[^A-Za-z0-9+/=]', '', 'g'))))
       ELSE json_extract_string(body, '$.content') END AS text
FROM {files})"""


DECODED = decoded_sql()

# Each repository's chosen manifest: readable root requirements.txt, else pyproject.toml.
CHOSEN = f"""(SELECT name, path, text FROM (
  SELECT name, path, text, row_number() OVER (
    PARTITION BY name ORDER BY CASE path WHEN 'requirements.txt' THEN 0 ELSE 1 END) AS rn
  FROM {DECODED} WHERE path IN ('requirements.txt', 'pyproject.toml') AND text IS NOT NULL)
WHERE rn = 1)"""

REQ_TOKEN_RE = "^[^#<=>]*"
DEP_NAME_RE = r"^[\s\x{FEFF}]*([A-Za-z0-9][\w.-]*)\s*(?:$|[\[(;@#<=>!~])"
AFTER_FIRST_LINE_RE = r"(?s)^[^\n]*\n(.*)$"
POETRY_KEY_RE = r"""(?m)^[ \t]*["']?([A-Za-z0-9][\w.-]*)["']?[ \t]*="""
PEP_ARRAY_RE = r"""(?m)^dependencies\s*=\s*\[((?:"[^"]*"|'[^']*'|#[^\n]*|[^\]"'#]+)*)\]"""
PEP_ITEM_RE = r"""#[^\n]*|"[^"]*"|'[^']*'"""
PEP_NAME_RE = r"""^["']\s*([A-Za-z0-9][\w.-]*)"""


def _q(pattern: str) -> str:
    return "'" + pattern.replace("'", "''") + "'"


def requirement_tokens_sql(files: str) -> str:
    """Rows (name, repo_dep) of the raw requirement tokens of a relation (name, text)."""
    return f"""(SELECT name, tok AS repo_dep FROM (
  SELECT name, regexp_extract(line, {_q(REQ_TOKEN_RE)}, 0) AS tok
  FROM (SELECT name, unnest(string_split(text, chr(10))) AS line FROM {files}))
WHERE length(tok) > 0)"""


def requirement_names_sql(files: str) -> str:
    """Rows (name, repo_dep) of the normalized requirement names of a relation (name, text)."""
    return f"""(SELECT name, lower(tok) AS repo_dep FROM (
  SELECT name, regexp_extract(line, {_q(DEP_NAME_RE)}, 1) AS tok
  FROM (SELECT name, unnest(string_split(text, chr(10))) AS line FROM {files}))
WHERE tok <> '')"""


def pyproject_names_sql(files: str, lower: bool = False) -> str:
    """Rows (name, repo_dep) of the pyproject dependency names of a relation (name, text)."""
    case = "lower(n)" if lower else "n"
    tables = (
        "list_filter(string_split(chr(10) || text, chr(10) || '['), "
        "lambda p: starts_with(p, 'tool.poetry.dependencies]'))"
    )
    keys = (
        f"flatten(list_transform({tables}, lambda p: regexp_extract_all("
        f"regexp_extract(p, {_q(AFTER_FIRST_LINE_RE)}, 1), {_q(POETRY_KEY_RE)}, 1)))"
    )
    poetry = f"list_filter({keys}, lambda x: x <> '' AND x <> 'python')"
    pep = (
        f"list_filter(list_transform(list_filter(regexp_extract_all(regexp_extract(text, "
        f"{_q(PEP_ARRAY_RE)}, 1), {_q(PEP_ITEM_RE)}, 0), lambda i: NOT starts_with(i, '#')), "
        f"lambda i: regexp_extract(i, {_q(PEP_NAME_RE)}, 1)), lambda x: x <> '')"
    )
    return f"(SELECT name, {case} AS repo_dep FROM (SELECT name, unnest(list_concat({poetry}, {pep})) AS n FROM {files}))"


def manifest_tokens_sql(normalize: bool = False) -> str:
    """Rows (name, repo_dep) of the tokens of each repository's chosen manifest."""
    req = f"(SELECT name, text FROM {CHOSEN} WHERE path = 'requirements.txt')"
    py = f"(SELECT name, text FROM {CHOSEN} WHERE path = 'pyproject.toml')"
    if normalize:
        return f"({requirement_names_sql(req)} UNION ALL {pyproject_names_sql(py, lower=True)})"
    return f"({requirement_tokens_sql(req)} UNION ALL {pyproject_names_sql(py)})"


def dependency_rows_sql(pairs: str = RECENT_PAIRS, normalize: bool = False) -> str:
    """Rows (paper_url, repo_url, repo_dep) of pairs joined to their manifest tokens."""
    return f"""(SELECT p.paper_url, p.repo_url, t.repo_dep FROM {pairs} p
  JOIN {manifest_tokens_sql(normalize)} t ON p.repo_key = t.name)"""


DEPENDENCY_ROWS = dependency_rows_sql()
FRAMEWORK_LIST = "('tensorflow', 'torch', 'theano', 'keras')"


def window_pairs_sql(date_from: str, date_to: str) -> str:
    """Pairs of paper rows dated in a closed window and their GitHub link rows."""
    return f"""(SELECT p.paper_url, p.date, l.repo_url, {repo_key_sql('l.repo_url')} AS repo_key
  FROM {PAPER} p JOIN link_dump l ON p.paper_url = l.paper_url
  WHERE p.date BETWEEN DATE '{date_from}' AND DATE '{date_to}'
    AND starts_with(l.repo_url, 'https://github.com/'))"""


def refresh_runs_sql(windows: list[tuple[str, str]]) -> str:
    """Dependency rows stored by successive runs over the given windows.

    Each run skips links whose repo_url already has rows from the earlier runs.
    """
    parts, stored = [], []
    for i, (lo, hi) in enumerate(windows):
        pairs = window_pairs_sql(lo, hi)
        if stored:
            pairs = f"(SELECT * FROM {pairs} WHERE repo_url NOT IN (SELECT repo_url FROM ({' UNION ALL '.join(stored)})))"
        run = f"r{i}"
        parts.append(f"{run} AS (SELECT * FROM {dependency_rows_sql(pairs)})")
        stored.append(f"SELECT repo_url FROM {run}")
    union = " UNION ALL ".join(f"SELECT * FROM r{i}" for i in range(len(windows)))
    return "WITH " + ", ".join(parts) + " " + union


# Pushes matched once per recent pair, with their shard.
MATCHED_ACTIVITY = f"""(SELECT e.name, e.created_at, e.event_date FROM {PUSHES} e
  JOIN {RECENT_PAIRS} p ON p.repo_key = e.name)"""
