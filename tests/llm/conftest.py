from collections.abc import Iterator

import pytest

from tests.llm.support import LARGE_SCALE_CONF
from tests.support import session_options


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with session_options(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def generated_code(spark) -> Iterator[None]:
    """Re-enable codegen, which the fast test session disables. Without it, each line is copied once per shingle."""
    with session_options(
        spark,
        {
            "spark.sql.codegen.factoryMode": "FALLBACK",
            "spark.sql.codegen.wholeStage": True,
        },
    ):
        yield
