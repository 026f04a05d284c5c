import pytest

from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark):
    return with_conflicting_columns(create_documents_df(spark, []))
