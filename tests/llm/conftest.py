import random

import pytest


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.fixture
def words(rng):
    """A maker of invented prose; made up for the tests."""
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    return lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
