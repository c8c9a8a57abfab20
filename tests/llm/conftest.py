import pytest

from tagtide.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(autouse=True)
def few_tasks(request):
    if "spark" in request.fixturenames:
        request.getfixturevalue("two_partitions")
