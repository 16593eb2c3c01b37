import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.llm.plain import DOCUMENTS_SCHEMA, generate_text

# Column names that the operators also use, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row word bit bits kept label count size body fingerprint sender score start ids source_no times bucket folder"
    " passage keep_id component_id n_points lang_pred ambiguous _rank _salt"
).split()


@pytest.fixture(scope="session")
def table(spark):
    """Return a DataFrame factory that pads short tuples with nulls and adds the conflicting columns."""

    def create_df(rows, schema=DOCUMENTS_SCHEMA):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        df = spark.createDataFrame(
            pa.Table.from_pylist(
                [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
            )
        )
        return df.coalesce(3).withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash"))
        )

    return create_df


@pytest.fixture(scope="session")
def odd_rows():
    """Synthetic edge-case documents: nulls in every column, empty and very long texts, ties, duplicate texts and rows."""
    regular_rows = [
        (
            10 + n,
            generate_text(n, 30 + 11 * n, "aa" if n % 2 else "bb"),
            "aa" if n % 2 else "bb",
        )
        for n in range(30)
    ]
    original = generate_text("original", 400)
    long_text = generate_text("long", 90_000)
    edge_case_rows = [
        (-7, None, "aa"),
        (0, "", None),
        (1, " \t\n\v\f\r", "bb"),
        (2, "12 + 34", "aa"),
        (3, "One", None),
        (
            4,
            "one  TWO É <|endoftext|> <|ENDOFTEXT|> J\u030c It's x.y, Ab,c \0\0 😀",
            "aa",
        ),
        (50, original, "aa"),
        (51, original, "aa"),
        (52, original.replace(" ", "\t "), "aa"),
        (53, original.replace(" ", " \n"), "aa"),
        (54, original.upper() + " more", "aa"),
        (
            55,
            f"{generate_text('head', 20)} {original[300:900]} {generate_text('tail', 20)}",
            "aa",
        ),
        (56, "ab" * 300 + "x" * 400, "aa"),
        (2**40, f"{long_text} {long_text[1000:3000]}", "aa"),
    ]
    rows = [
        (*row, [None, "é", "Z", "a"][n % 4], None)
        for n, row in enumerate([*regular_rows, *edge_case_rows])
    ]
    return [*rows, rows[5], rows[36], (None, "no id", "aa", "a", 5)]


@pytest.fixture(scope="session")
def odd_texts(odd_rows):
    """(doc_id, text) pairs for the edge-case rows with a non-null ID."""
    return [row[:2] for row in odd_rows if row[0] is not None]


@pytest.fixture(scope="session")
def odd_docs(table, odd_rows):
    return table(odd_rows)


@pytest.fixture(scope="session")
def no_docs(table):
    return table([])


@pytest.fixture(scope="session")
def sample_folder(data_dir):
    return str(data_dir / "sf0.01")
