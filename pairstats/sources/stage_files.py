"""Read and write the tab-separated files that pass data between stages.

Fields are neither quoted nor escaped. Malformed lines are skipped, since directories of interrupted
runs contain truncated lines and reports. A *lines* DataFrame has the columns ``line_id`` (read
order), ``run_id`` and ``line_text``.

Every reader first validates published outputs against their manifests, so that a job fails fast
instead of producing a result from incomplete input.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pairstats.functions.text import finite_number_sql, integer_sql, tab_field_sql
from pairstats.operators.columns import with_struct_fields
from pairstats.operators.ranking import with_position
from pairstats.operators.skew import lookup_join
from pairstats.sources.filesystem import FileSystem, literally
from pairstats.sources.manifests import SIDE_FOLDER, InputFiles, find_verified_inputs
from pairstats.sources.scratch import materialize
from pairstats.sources.stage_tables import DecadeRange, filter_decades
from pairstats.sources.tables import SCHEMAS, create_literal_df

# Run ID for text files outside any ``run_id=...`` directory.
DEFAULT_RUN_ID = "default"

# Side table that stores a copy of the count lines tagged N (the decade totals).
DECADE_TOTALS_FOLDER = f"{SIDE_FOLDER}/decade_totals"

_PARSERS_BY_TYPE = {"string": str, "bigint": integer_sql, "double": finite_number_sql}


@dataclass(frozen=True)
class Field:
    """A typed column and the SQL expression that extracts its text from a line's ``parts`` array.

    An ``early`` field is extracted from ``line_text`` instead, so that a filter on it discards
    lines before they are split.
    """

    name: str
    type: str
    text: str
    early: bool = False

    @property
    def sql(self) -> str:
        """The SQL expression for the typed value, aliased to the field name."""
        return f"{_PARSERS_BY_TYPE[self.type](self.text)} AS {self.name}"


@dataclass(frozen=True)
class LineLayout:
    """The line format of a ``stage``: its fields and a completeness predicate on ``parts``."""

    stage: str
    fields: tuple[Field, ...]
    is_complete: str

    @property
    def columns(self) -> list[str]:
        """The field names, in output order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The fields as a Spark DDL schema string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def parse_all(self, lines_df: DataFrame) -> DataFrame:
        """Parse every line into ``line_id``, ``run_id``, the typed fields and ``well_formed``."""
        fields_sql = ", ".join(field.sql for field in self.fields if not field.early)
        numeric_checks = [
            f"{field.name} IS NOT NULL"
            for field in self.fields
            if field.type != "string"
        ]
        split_df = lines_df.selectExpr(
            "line_id",
            "run_id",
            r"split(trim(TRAILING '\t' FROM line_text), '\t') AS parts",
            *(field.sql for field in self.fields if field.early),
        )
        typed_df = with_struct_fields(
            split_df, expr(f"struct({fields_sql}, {self.is_complete} AS complete)")
        )
        well_formed_sql = " AND ".join(["complete IS TRUE", *numeric_checks])
        return typed_df.selectExpr(
            "line_id", "run_id", *self.columns, f"{well_formed_sql} AS well_formed"
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse only the well-formed lines into ``line_id``, ``run_id`` and the typed fields."""
        return self.parse_all(lines_df).filter("well_formed").drop("well_formed")

    def format(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Serialize rows to ``line_text``, retaining ``keep_cols``. Doubles keep full precision."""
        return df.selectExpr(
            *keep_cols, rf"concat_ws('\t', {', '.join(self.columns)}) AS line_text"
        )


def _positional_fields(**types: str) -> tuple[Field, ...]:
    return tuple(
        Field(name, types[name], f"get(parts, {i})") for i, name in enumerate(types)
    )


_PAIR_FIELD_TYPES = {
    "lang": "string",
    "decade": "bigint",
    "w1": "string",
    "w2": "string",
}

COUNT_LINES = LineLayout(
    "counts",
    (
        *_positional_fields(lang="string", decade="bigint"),
        Field("tag", "string", tab_field_sql("line_text", 3), early=True),
        Field("p1", "string", "if(get(parts, 2) = 'N', NULL, get(parts, 3))"),
        Field("p2", "string", "if(get(parts, 2) = 'C12', get(parts, 4), NULL)"),
        Field("count", "bigint", "try_element_at(parts, -1)"),
    ),
    # Minimum number of fields required for each tag.
    "size(parts) >= try_element_at(map('C12', 6, 'C1', 5, 'C2', 4, 'N', 4), get(parts, 2))",
)
JOIN1_LINES = LineLayout(
    "join1",
    _positional_fields(**_PAIR_FIELD_TYPES, c12="bigint", c1="bigint"),
    "size(parts) >= 6",
)
JOIN2_LINES = LineLayout(
    "join2",
    _positional_fields(**_PAIR_FIELD_TYPES, c12="bigint", c1="bigint", c2="bigint"),
    "size(parts) >= 7",
)
SCORE_LINES = LineLayout(
    "scores", _positional_fields(**_PAIR_FIELD_TYPES, llr="double"), "size(parts) = 5"
)


def _read_text_lines(
    spark: SparkSession, paths: Sequence[str], run_per_folder: bool
) -> DataFrame:
    """Read text files into a lines DataFrame, numbering the files in path order.

    ``line_id`` combines the file number with a position in the file: the byte offset of the line's
    input split plus the number of lines the task read before it. This preserves read order without
    an extra pass to count lines.

    Files outside ``run_id=...`` directories form a single run, or one run per directory if
    ``run_per_folder`` is set.
    """
    if not paths:
        return create_literal_df(spark, [], SCHEMAS["count_lines"])
    paths = list(map(literally, paths))
    listing_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    listing_df = listing_df.selectExpr("_metadata.file_path", "0 AS everything")
    files_df = with_position(listing_df, ["everything"], ["file_path"]).selectExpr(
        "file_path",
        "position AS file_number",
        f"{_run_id_sql(run_per_folder)} AS run_id",
    )
    lines_df = spark.read.text(paths, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path",
        f"_metadata.file_block_start + monotonically_increasing_id() % {1 << 33} AS place",
        "value AS line_text",
    )
    return lookup_join(lines_df, materialize(files_df), ["file_path"]).selectExpr(
        "shiftleft(file_number, 40) + place AS line_id", "run_id", "line_text"
    )


def _run_id_sql(run_per_folder: bool) -> str:
    run_id_sql = (
        "try_element_at(regexp_extract_all(file_path, '/run_id=([^/]*)(?=/)'), -1)"
    )
    # The run ID is percent-encoded twice: as a partition value and as part of a URL.
    for _ in range(2):
        run_id_sql = f"url_decode(replace({run_id_sql}, '+', '%2B'))"
    parent_dir_sql = "regexp_replace(file_path, '/[^/]*$', '')"
    return f"ifnull({run_id_sql}, {parent_dir_sql if run_per_folder else repr(DEFAULT_RUN_ID)})"


def _is_table(source: InputFiles) -> bool:
    return any(path.endswith(".parquet") for path in (*source.files, *source.roots()))


def _table(spark: SparkSession, source: InputFiles) -> DataFrame:
    root, *other_roots = source.roots()
    reader = spark.read if other_roots else spark.read.option("basePath", f"{root}/")
    return reader.parquet(*map(literally, source.files))


def _read_input_lines(
    spark: SparkSession, inputs: list[InputFiles], run_per_folder: bool = False
) -> DataFrame:
    dfs = [_table(spark, source) for source in inputs if _is_table(source)]
    text_paths = [
        path for source in inputs if not _is_table(source) for path in source.files
    ]
    if text_paths or not dfs:
        dfs.append(_read_text_lines(spark, text_paths, run_per_folder))
    return reduce(DataFrame.unionByName, dfs)


def _rows(
    spark: SparkSession,
    inputs: list[InputFiles],
    layout: LineLayout,
    run_per_folder: bool = False,
    decades: DecadeRange | None = None,
) -> DataFrame:
    def parse_and_filter(
        raw_df: DataFrame, source: InputFiles | None = None
    ) -> DataFrame:
        df = layout.parse(raw_df) if "line_text" in raw_df.columns else raw_df
        df = filter_decades(df, source and source.output, decades)
        return df.select(
            *{"line_id"}.intersection(df.columns), "run_id", *layout.columns
        )

    dfs = [
        parse_and_filter(_table(spark, source), source)
        for source in inputs
        if _is_table(source)
    ]
    if (
        text_inputs := [source for source in inputs if not _is_table(source)]
    ) or not dfs:
        dfs.append(
            parse_and_filter(_read_input_lines(spark, text_inputs, run_per_folder))
        )
    if any("line_id" in df.columns for df in dfs):
        dfs = [
            df if "line_id" in df.columns else df.selectExpr("0L AS line_id", "*")
            for df in dfs
        ]
    return reduce(DataFrame.unionByName, dfs)


def _find_totals_inputs(spark: SparkSession, counts_path: str) -> list[InputFiles]:
    """Return each counts output's totals side table, falling back to all of its files."""
    return [
        source._replace(files=source.side_table(DECADE_TOTALS_FOLDER) or source.files)
        for source in find_verified_inputs(spark, counts_path, COUNT_LINES.stage)
    ]


def read_stage_lines(spark: SparkSession, path: str, layout: LineLayout) -> DataFrame:
    """Read raw lines from the text files or lines table at a path or glob pattern."""
    return _read_input_lines(spark, find_verified_inputs(spark, path, layout.stage))


def read_stage(
    spark: SparkSession,
    path: str,
    layout: LineLayout,
    run_per_folder: bool = False,
    decades: DecadeRange | None = None,
) -> DataFrame:
    """Read a stage as typed rows, from raw lines or the Parquet output of full runs."""
    return _rows(
        spark,
        find_verified_inputs(spark, path, layout.stage),
        layout,
        run_per_folder,
        decades,
    )


def read_decade_totals(spark: SparkSession, counts_path: str) -> DataFrame:
    """Read the decade totals (N rows) of stored counts, avoiding a full scan where possible.

    Published count lines keep their totals in a side table, and full runs keep them in a partition.
    A full scan is only needed for external counts or a glob that matches just some part files.
    """
    return _rows(spark, _find_totals_inputs(spark, counts_path), COUNT_LINES).filter(
        "tag = 'N'"
    )


def write_count_lines(counts_df: DataFrame, path: str) -> None:
    """Write tagged counts as text, and copy their N lines to a side table."""
    COUNT_LINES.format(counts_df).write.text(path)
    decade_totals_df = counts_df.filter("tag = 'N'").repartition("lang")
    COUNT_LINES.format(decade_totals_df).write.text(f"{path}/{DECADE_TOTALS_FOLDER}")


def write_run_lines(df: DataFrame, layout: LineLayout, path: str) -> None:
    """Write the rows as text, partitioned by ``run_id``."""
    layout.format(df, "run_id").write.partitionBy("run_id").text(path)


def read_run_lines(spark: SparkSession, layout: LineLayout, path: str) -> DataFrame:
    """Read the rows written by :func:`write_run_lines`."""
    if not FileSystem(spark, path).glob(f"{path}/run_id=*"):
        return create_literal_df(spark, [], f"run_id string, {layout.schema}")
    lines_df = spark.read.schema("line_text string, run_id string").text(
        path, lineSep="\n"
    )
    return layout.parse(lines_df.selectExpr("*", "0L AS line_id")).drop("line_id")


def write_result_files(
    ranked_df: DataFrame, partition_cols: list[str], path: str
) -> None:
    """Write top lists as text, one file per partition, sorted by decade and rank."""
    sorted_df = ranked_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "decade", "rank"
    )
    SCORE_LINES.format(sorted_df, *partition_cols).write.partitionBy(
        *partition_cols
    ).text(path)
