"""The wide sample table: one row per milk test, covariates beside one column per wavenumber."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.buckets import nan_to_null
from ..functions.spectral import band_keep, spectral_columns

SAMPLE_TABLE = "milk_samples"
MIN_CHANNELS = 7


@dataclass(frozen=True)
class SpectralLayout:
    """The spectral columns of a wide table, in ascending wavenumber order."""

    columns: tuple[str, ...]
    wavenumbers: tuple[float, ...]

    @classmethod
    def of(cls, df: DataFrame, prefix: str = "wn_") -> "SpectralLayout":
        found = spectral_columns(df.columns, prefix)
        return cls(tuple(c for c, _ in found), tuple(w for _, w in found))

    def __len__(self) -> int:
        return len(self.columns)

    def validate(self, minimum: int = MIN_CHANNELS) -> "SpectralLayout":
        if len(self.columns) < minimum:
            raise ValueError(f"expected at least {minimum} spectral columns, found {len(self.columns)}")
        return self

    def band(self, preset: str) -> "SpectralLayout":
        keep = band_keep(list(self.wavenumbers), preset)
        return SpectralLayout(tuple(self.columns[i] for i in keep), tuple(self.wavenumbers[i] for i in keep))

    def array(self) -> F.Column:
        """The spectral cells as one array, NaN turned into NULL elements.

        Built from one SQL string: a wide table has hundreds of columns, and one parsed
        expression is far cheaper to plan than one Column object per cell.
        """
        cells = ", ".join(f"nanvl(`{c}`, CAST(NULL AS DOUBLE))" for c in self.columns)
        return F.expr(f"array({cells})")

    def wavenumber_array(self) -> F.Column:
        """The axis as a literal array of doubles."""
        return F.expr("array(" + ", ".join(f"CAST({w!r} AS DOUBLE)" for w in self.wavenumbers) + ")")

    def axis(self, spark: SparkSession) -> DataFrame:
        """(pos, wavenumber) rows, one per spectral column; sized by the schema, not the data."""
        schema = T.StructType([T.StructField("pos", T.IntegerType(), False),
                               T.StructField("wavenumber", T.DoubleType(), False)])
        return spark.createDataFrame([(i, w) for i, w in enumerate(self.wavenumbers)], schema)


def read_sample_table(spark: SparkSession, data_dir: str | DataFrame, name: str = SAMPLE_TABLE) -> DataFrame:
    """The wide sample table stored as Parquet in ``data_dir``; a table given instead is returned as it is."""
    if isinstance(data_dir, DataFrame):
        return data_dir
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


WHOLE_NUMBERS = {"disease": "int", "dim": "int", "parity": "int", "cow_id": "bigint", "sample_id": "bigint"}
MEASURED = ["disease_in", "milkweightlbs", "cells", "totalfa", "lactose", "protein", "conductivity"]


def read_wide_csv(spark: SparkSession, path: str, label_column: str = "sample_id") -> DataFrame:
    """A headered wide CSV with ``NA`` for missing values and ``Inf`` for infinity.

    An unnamed first column (a row label written by pandas or R) becomes ``label_column``.
    Spectral headers (``1041.48`` or ``X1041.48``) become ``wn_`` names, so the rest of
    the package sees one layout.  The types follow from the header, so no pass over the data
    is needed to find them; columns that the package does not know stay text.
    """
    reader = (spark.read.option("header", True).option("nullValue", "NA")
              .option("positiveInf", "Inf").option("negativeInf", "-Inf"))
    fields, renamed = [], []
    for i, c in enumerate(reader.csv(path).columns):
        stem = c[1:] if c.startswith("X") else c
        name = label_column if i == 0 and (c.startswith("_c") or c in ("", "index", "Unnamed: 0")) else c
        if stem.replace(".", "", 1).isdigit():
            name = "wn_" + f"{float(stem):.2f}".replace(".", "_")
        # Whole numbers may be written as 2.0, so all numbers but the labels are read as doubles.
        number = name.startswith("wn_") or name in MEASURED or name in WHOLE_NUMBERS
        kind = "bigint" if name in (label_column, "cow_id") else "double" if number else "timestamp_ntz" if name == "test_time" else "string"
        fields.append(f"c{i} {kind}")
        renamed.append(f"cast(c{i} as {WHOLE_NUMBERS.get(name, kind)}) as `{name}`")
    return reader.schema(", ".join(fields)).csv(path).selectExpr(*renamed)


def pack_spectrum(df: DataFrame, layout: SpectralLayout | None = None,
                  out: str = "spectrum") -> tuple[DataFrame, SpectralLayout]:
    """Replace the spectral columns by one ascending ``spectrum`` array.

    Floating covariates have NaN turned into NULL; every other value passes unchanged.
    """
    layout = (layout or SpectralLayout.of(df)).validate()
    spectral = set(layout.columns)
    kept = []
    for field in df.schema.fields:
        if field.name in spectral:
            continue
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            col = nan_to_null(col).cast(field.dataType).alias(field.name)
        kept.append(col)
    return df.select(*kept, layout.array().alias(out)), layout
