"""Input and output file formats."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.columns import ID, SALE_DATE

# Columns whose CSV header differs from their name in tables.
CSV_HEADERS = {ID: "ID", SALE_DATE: "date"}

# UTF-8, header validated on read, embedded quotes escaped by doubling, whitespace preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source, its options, and a mapping from column names to stored names."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_export(self) -> bool:
        """Whether this is CSV, which is written for consumers that do not use this library."""
        return self.name == "csv"

    def stored_name(self, column: str) -> str:
        return self.headers.get(column, column)


PARQUET = FileFormat("parquet")
CSV = FileFormat("csv", _CSV_OPTIONS, CSV_HEADERS)

# For large, repetitive tables. Gzip files are not splittable, so rows per file are capped.
GZIP_CSV = FileFormat(
    "csv",
    {**_CSV_OPTIONS, "compression": "gzip", "maxRecordsPerFile": "1000000"},
    CSV_HEADERS,
)

# For free text. Records may span lines, so files are not splittable; the explicit line separator
# prevents the parser from normalizing line breaks inside a value.
TEXT_CSV = FileFormat(
    "csv",
    {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "lineSep": "\n",
        "quoteAll": "true",
        "maxRecordsPerFile": "1000000",
    },
    CSV_HEADERS,
)


def read_csv(
    spark: SparkSession, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV with a header, resolving the schema's columns by name rather than by position.

    All files in a folder must have the same column order. A different order, a missing column or a
    value that cannot be cast fails the job. Use `shelfcast.sources.till_exports` for files that
    are expected to vary in layout or contain malformed lines.
    """
    raw_df = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line).csv(path)
    fields = {
        CSV.stored_name(column.name): column for column in StructType.fromDDL(schema)
    }
    missing = [header for header in fields if header not in raw_df.columns]
    if missing:
        raise ValueError(
            f"{path} lacks the columns {missing}; its header is {raw_df.columns}"
        )
    return raw_df.select(
        [
            F.col(name).cast(column.dataType).alias(column.name)
            for name, column in fields.items()
        ]
    )
