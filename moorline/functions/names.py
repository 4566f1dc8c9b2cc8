"""Column expressions for the fleet's naming conventions.

An instrument is identified by its designator, ``site-node-port-instrument``, and a stream by its
``table_name``, ``designator-method-streamname``.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_substr,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

from moorline.functions.columns import (
    ColumnOrName,
    as_column,
    case_when,
    concat_ws_strict,
)

DESIGNATOR_LENGTH = 27
DESIGNATOR_SEGMENTS = ("site", "node", "port", "instrument")

# Instrument family codes. If two match at the same position, the first listed takes precedence.
FAMILY_CODES = (
    "MOP HYDGN0 VEL3D ADCP FLOBN ZPLS BOTPT HYDBB OBSBB METBK CTD TMPSF CAMHD CAM FDCHP DO ENG FL "
    "HPIES THSPH RASFL TRHPH HYDLF MASSP NUTNR OSMOI PPSDN PCO2A PCO2W PARAD PRESF PHSEN OBSSP "
    "VELPT SPKIR OPTAA WAVSS PREST COVIS AOA SCT SCP D1000"
).split()

# Parameters that the source still lists under a legacy name.
RENAMED_PARAMETERS = {"pressure_depth": "pressure"}


def table_name(
    designator: ColumnOrName, method: ColumnOrName, stream: ColumnOrName
) -> Column:
    """Build a stream's table name, returning null if any part is null."""
    return concat_ws_strict("-", designator, method, stream)


def segment(name: ColumnOrName, index: int) -> Column:
    """Return the hyphen-separated segment at a zero-based index, or null if out of range."""
    return get(split(name, "-"), index)


def is_stream_name(name: ColumnOrName = "table_name") -> Column:
    """Return whether a name has the six segments of a stream name."""
    return size(split(name, "-")) == 6


def designator_of(name: ColumnOrName = "table_name") -> Column:
    """Extract the designator (first four segments) from a stream name."""
    return substring_index(name, "-", 4)


def method_and_stream(name: ColumnOrName = "table_name") -> Column:
    """Extract the last two segments of a stream name."""
    return substring_index(name, "-", -2)


def designator_prefix(name: ColumnOrName = "table_name") -> Column:
    """Return the first ``DESIGNATOR_LENGTH`` characters of a name."""
    return substring(name, 1, DESIGNATOR_LENGTH)


def designator_of_folder(dir_name: ColumnOrName) -> Column:
    """Extract the designator from a stream directory name, or null if the name doesn't match."""
    return regexp_substr(dir_name, lit(r"\A\w+(-\w+){3}(?=(-\w+){2})"))


def family_code(designator: ColumnOrName) -> Column:
    """Extract the leftmost family code from the instrument segment, or null if none matches."""
    return regexp_substr(segment(designator, 3), lit("|".join(FAMILY_CODES)))


def base_name(path: ColumnOrName) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def join_path(root: str, name: ColumnOrName) -> Column:
    """Join ``root`` and ``name`` with a slash."""
    return concat(lit(f"{root}/"), name)


def absolute_url(url: ColumnOrName, base_url: str) -> Column:
    """Prefix a URL with ``base_url`` unless it already contains ``https://``."""
    url = as_column(url)
    return case_when(
        (url.contains("https://"), url), otherwise=concat(lit(base_url), url)
    )


def normalize_parameter_name(name: ColumnOrName) -> Column:
    """Replace a legacy parameter name with its current name."""
    name = as_column(name)
    renames = [(name == old, new) for old, new in RENAMED_PARAMETERS.items()]
    return case_when(*renames, otherwise=name)


def display_name(variable: ColumnOrName) -> Column:
    """Title-case each run of letters in a variable name and replace underscores with spaces."""

    def capitalize(word: Column) -> Column:
        first = substring(word, 1, 1)
        rest = substr(word, lit(2))
        # ASCII fast path: Spark takes seconds to load its Unicode case tables on first use.
        is_ascii = length(word) == octet_length(word)
        ascii_result = concat(
            translate(first, ascii_lowercase, ascii_uppercase),
            translate(rest, ascii_uppercase, ascii_lowercase),
        )
        return when(is_ascii, ascii_result).otherwise(concat(upper(first), lower(rest)))

    spaced = translate(variable, "_", " ")
    words = regexp_extract_all(spaced, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(words, capitalize), "")


def data_level(product_id: ColumnOrName) -> Column:
    """Extract the processing level from a product id, or null unless there is exactly one."""
    levels = regexp_extract_all(product_id, lit(r"L(\d+)"))
    return when(size(levels) == 1, get(levels, 0).cast("double"))
