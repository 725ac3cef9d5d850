"""Reference SQL stating what a query returns, for testing the Spark jobs.

A query's reference SQL is the file ``NAME.sql`` beside the operator code
that computes it.  It is DuckDB SQL over the tables of a data folder,
registered as views under their table names, and states the result of the
query NAME independently of the Spark plan, so tests can compare the two.
"""

from importlib import resources

SQL_PACKAGES = ["adkpi.operators"]


def load(name: str) -> str:
    return load_all()[name]


def load_all() -> dict[str, str]:
    found = {}
    for pkg in SQL_PACKAGES:
        for p in resources.files(pkg).iterdir():
            if p.name.endswith(".sql"):
                found[p.name[:-4]] = p.read_text()
    return dict(sorted(found.items()))
