import pytest


@pytest.fixture
def rows(spark):
    """Builds a small table; the extra column has a name that the jobs also use inside."""
    def build(data, schema, extra="component"):
        df = spark.createDataFrame(data, schema)
        return df.selectExpr("*", f"'x' as {extra}")
    return build
