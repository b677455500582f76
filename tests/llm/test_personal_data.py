"""Account secrets in their usual spellings. All values are made up for the test."""

import pytest

from vitrine.llm.personal_data import find_spans


def accounts(text):
    return [text[start:end] for start, kind, end in find_spans(text) if kind == 5]


@pytest.mark.parametrize(
    "text, value",
    [
        ('{"apiKey": "a1b2c3d4e5f6a7b8"}', "a1b2c3d4e5f6a7b8"),
        ("api-key: a1b2c3d4e5f6a7b8", "a1b2c3d4e5f6a7b8"),
        ("The API key is a1b2c3d4e5f6a7b8.", "a1b2c3d4e5f6a7b8"),
        ("ACCESS_KEY=a1b2c3d4e5f6a7b8", "a1b2c3d4e5f6a7b8"),
        ("Authorization: Bearer ab12.cd34.ef56== and more", "ab12.cd34.ef56=="),
        ("pwd=Tr0ub4dor&3 next", "Tr0ub4dor&3"),
        ("password: swordfish\nnext line", "swordfish"),
        ("password: secret1", "secret1"),
        (f'password: "{"long words " * 40}"', "long words " * 40),
    ],
)
def test_values_after_cues_are_found(text, value):
    assert accounts(text) == [value]


@pytest.mark.parametrize("text", ["password: required field", "Password: required, at least", "the bearer of good news", "a token of thanks", ""])
def test_prose_after_cues_is_left_alone(text):
    assert accounts(text) == []
