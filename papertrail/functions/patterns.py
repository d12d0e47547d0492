"""Regular expressions and constants used by the column functions.

Patterns are Java regular expressions (Spark evaluates them on the JVM). They are kept
together so that the rules each tokenizer follows can be read in one place.
"""

# Prefix a link must start with, exactly, to count as a GitHub link.
GITHUB_PREFIX = "https://github.com/"

# The deep-learning frameworks the framework reports look for, compared exactly.
FRAMEWORKS = ("tensorflow", "torch", "theano", "keras")

# Root manifest files, in order of preference.
REQUIREMENTS_PATH = "requirements.txt"
PYPROJECT_PATH = "pyproject.toml"
MANIFEST_PATHS = (REQUIREMENTS_PATH, PYPROJECT_PATH)

# Date text: a four-digit year, optional month and day of one or two digits, then
# optionally 'T' or white space and anything. Surrounding white space is allowed.
# Group 1 is the date part, which a date cast reads as yyyy, yyyy-m or yyyy-m-d.
DATE_TEXT = r"(?s)^\s*(\d{4}(?:-\d{1,2}(?:-\d{1,2})?)?)(?:[T\s].*)?$"

# Raw requirement token: a line up to its first '#', '<', '=' or '>'.
REQ_TOKEN = r"^[^#<=>]*"

# Package name at the start of a requirement line: optional white space or byte-order
# mark, a name, then optional white space and the end or a version/marker/extra sign.
DEP_NAME = r"^[\s\uFEFF]*([A-Za-z0-9][\w.-]*)\s*(?:$|[\[(;@#<=>!~])"

# Characters that are not part of the base64 alphabet; removed before decoding.
B64_NOISE = r"[^A-Za-z0-9+/=]"

# Poetry dependency tables: the text is cut at every line starting with '[', and the
# pieces that start with this header (without its '[') are the tables; a table's
# body is its piece after the header line.
POETRY_HEADER = "tool.poetry.dependencies]"
SECTION_BREAK = r"\n\["
AFTER_FIRST_LINE = r"(?s)^[^\n]*\n(.*)$"

# A key line inside that table, with an optionally quoted name.
POETRY_KEY = r"""(?m)^[ \t]*["']?([A-Za-z0-9][\w.-]*)["']?[ \t]*="""

# Body of a top-level PEP 621 'dependencies = [ ... ]' array; strings and comments may
# hold ']' without closing it.
PEP_ARRAY = r"""(?m)^dependencies\s*=\s*\[((?:"[^"]*"|'[^']*'|#[^\n]*|[^\]"'#]++)*+)\]"""

# Items of that array: comments and quoted strings.
PEP_ITEM = r"""#[^\n]*|"[^"]*"|'[^']*'"""

# Leading package name of a quoted PEP 508 requirement, quote included.
PEP_NAME = r"""^["']\s*([A-Za-z0-9][\w.-]*)"""
