"""Spark-native engine for case-control studies on milk infrared spectra.

The package turns a wide sample table (covariates beside one absorbance column per
wavenumber) and raw spectrometer uploads into cleaned cohorts, model evaluations and
report statistics.  Every step is a DataFrame-in, DataFrame-out Spark job:

* ``sources``   - readers and writers: the wide sample table, ``.spc`` instrument files,
                  the study result tables.
* ``functions`` - column expressions: lead-time buckets, spectral band masks and
                  filters, seeded draws, distribution tails.
* ``operators`` - the data work: cleaning, features, cohorts, fitting, evaluation,
                  group statistics and importance reports.
* ``plans``     - end-to-end jobs that read a table folder and return a result.
* ``streaming`` - continuous ingest of newly arriving instrument files.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's functions by value inside Spark tasks.

    Pandas UDFs and grouped maps defined here then run on executors that do not have
    the package installed; installing it there as a wheel works the same way.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
