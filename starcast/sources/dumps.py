"""Readers and parsers for raw text dumps of ``user::movie::rating::ts`` and ``movie::title::genres`` lines.

The dumps have no header and no quoting, so they are read as plain text. A CSV reader would merge
fields after a quote and drop blank lines.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.numeric import is_on_scale
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.skew import Skew
from starcast.sources.tables import BYTES_PER_BATCH, create_file_stream_reader

# Numeric fields must fit in 64 bits and may be padded with spaces. Ratings may have decimals.
_INTEGER_PATTERN = " *-?[0-9]{1,18} *"
_DECIMAL_PATTERN = " *-?[0-9]{1,18}(?:[.][0-9]+)? *"
_RATING_LINE_PATTERN = (
    "^"
    + r"\t".join(
        (_INTEGER_PATTERN, _INTEGER_PATTERN, _DECIMAL_PATTERN, _INTEGER_PATTERN)
    )
    + r"\z"
)
_RATING_TYPES = {
    "user_id": "BIGINT",
    "movie_id": "BIGINT",
    "rating": "DOUBLE",
    "ts": "BIGINT",
}


@dataclass(frozen=True)
class TextDump:
    """A UTF-8 text source at ``path``, read as rows of ``file_name`` and ``line``.

    The path is a file or a directory of files. If ``names`` is set, each file is instead split across
    ``part=<digest>-<number>`` partitions, and ``names`` maps each ``digest`` to its ``file_name`` and line count ``n``.
    """

    path: str
    names: Dimension | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available lines as a batch DataFrame."""
        return self._with_file_name(spark.read.schema(self._schema).text(self.path))

    def stream(
        self, spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> DataFrame:
        """Stream lines from files as they arrive in the directory."""
        return self._with_file_name(
            create_file_stream_reader(spark, self._schema, bytes_per_batch).text(
                self.path
            )
        )

    def fingerprint(self, spark: SparkSession) -> str:
        """Hash the files' paths, sizes and modification times without reading their contents."""
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        digest_expr = (
            "coalesce(hex(bit_xor(xxhash64(path, length, modificationTime))), 'empty')"
        )
        return files_df.selectExpr(digest_expr).first()[0]

    @property
    def _schema(self) -> str:
        return "line STRING, part STRING" if self.names else "line STRING"

    def _with_file_name(self, lines_df: DataFrame) -> DataFrame:
        if self.names:
            parts_df = lines_df.selectExpr(
                "substring_index(part, '-', 1) AS digest", "line"
            )
            skew = Skew.from_counts(
                self.names.frame, self.names.keys, **self.names.totals
            )
            return lookup(
                parts_df, self.names.select("file_name"), how="inner", skew=skew
            ).select("file_name", "line")
        encoded_name = "replace(_metadata.file_name, '+', '%2B')"
        # URL-decode only the few names that need it, since decoding costs more than parsing the line.
        name_expr = f"IF(contains({encoded_name}, '%') OR contains({encoded_name}, '+'), url_decode({encoded_name}), {encoded_name})"
        return lines_df.selectExpr(f"{name_expr} AS file_name", "line")


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into a ``status`` and four typed columns. Malformed lines never raise an error.

    Fields are delimited by '::' or a tab. ``status`` is the first match among 'field_count',
    'bad_number', 'off_scale' and 'ok'. The typed columns are null unless it is 'ok'.
    """
    tab_delimited = r"replace(line, '::', '\t')"
    # Use a generator so downstream filters don't re-evaluate the split for every field they reference.
    split_df = lines_df.selectExpr(
        "*",
        rf"inline(array(struct(split({tab_delimited}, '\t', 5), {tab_delimited} RLIKE r'{_RATING_LINE_PATTERN}')))"
        " AS (fields, well_formed)",
    )
    validated_df = split_df.selectExpr(
        "*",
        f"""CASE WHEN size(fields) != 4 THEN 'field_count'
                 WHEN NOT well_formed THEN 'bad_number'
                 WHEN NOT {is_on_scale("try_cast(get(fields, 2) AS DOUBLE)")} THEN 'off_scale'
                 ELSE 'ok' END AS status""",
    )
    cast_exprs = (
        f"IF(status = 'ok', try_cast(get(fields, {index}) AS {data_type}), NULL) AS {name}"
        for index, (name, data_type) in enumerate(_RATING_TYPES.items())
    )
    return validated_df.selectExpr(*lines_df.columns, "status", *cast_exprs)


def filter_valid_ratings(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that contain a valid rating."""
    return parsed_df.where("status = 'ok'").drop("status")


def filter_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with the rejection reason in ``status``."""
    return parsed_df.where("status != 'ok'").drop(*_RATING_TYPES)


def parse_movie_lines(lines_df: DataFrame) -> DataFrame:
    """Split each ``line`` on its first two '::' delimiters into ``movie_id``, ``title`` and ``genres``.

    Missing fields become empty strings, and a non-numeric id becomes null.
    """
    return lines_df.selectExpr("line", "split(line, '::', 3) AS fields").selectExpr(
        "line",
        rf"IF(fields[0] RLIKE r'^{_INTEGER_PATTERN}\z', try_cast(fields[0] AS BIGINT), NULL) AS movie_id",
        "coalesce(get(fields, 1), '') AS title",
        "coalesce(get(fields, 2), '') AS genres",
    )
