import pytest

from timepoint.llm.tokens import Encoder

pytest.register_assert_rewrite("tests.llm.brute_force", "tests.llm.corpus")


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder.load()
