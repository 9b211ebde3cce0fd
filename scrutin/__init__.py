"""scrutin: election-results analytics on Apache Spark.

Result reports become audited constituency and candidate tables; election
questions (winners, seats, turnout, margins, rankings) are DataFrame operators;
question logs are routed and audited as whole tables; passages and memories are
searched with exact or approximate vector joins; answers are scored in bulk.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Pandas UDF kernels defined here then run on executors that do not have
    the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
