import pytest

from coinlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="coinlens-tests")


@pytest.fixture(scope="session")
def documents(spark):
    """Makes documents with columns whose names the operators use themselves."""

    def make(texts, sources=None):
        rows = [(i, t, (sources or ["s"] * len(texts))[i], "x", 1.5) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, n_dropped string, score double")

    return make
