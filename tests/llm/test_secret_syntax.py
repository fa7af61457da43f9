"""Secrets in the syntax of source and configuration files. All credentials are made up."""

import random
import re
import string

import pytest

from lextally.llm.secrets import secret_spans

VALUE = "Zx9!kd82Lm"
FOUND = [
    'SIGNING_KEY = "Zx9!kd82Lm"',
    "db.pwd: 'Zx9!kd82Lm'",
    '{"signing_key": "Zx9!kd82Lm"}',
    "pwd := `Zx9!kd82Lm`",
    'val pwd: String = "Zx9!kd82Lm"',
    'PWD = """Zx9!kd82Lm"""',
    "PWD = r'''Zx9!kd82Lm'''",
    'PWD = os.environ.get("PWD", "Zx9!kd82Lm")',
    'signing_key = config.get("x", "Zx9!kd82Lm")',
    'pwd = os.getenv("PWD") or "Zx9!kd82Lm"',
    'const pwd = process.env.PWD || "Zx9!kd82Lm"',
    '# pwd = "Zx9!kd82Lm"',
    'k = "Zx9!kd82Lm"\nSIGNING_KEY = k',
    "auth:\n  pwd: |\n    Zx9!kd82Lm\n  user: someone",
]
JOINED = [
    'pwd = "Zx9!k" + "d82Lm"',
    'pwd = "Zx9!k" "d82Lm"',
    'pwd = ("Zx9!k"\n       "d82Lm")',
    'pwd = "Zx9!k" + \\\n  "d82Lm"',
    'a = "Zx9!k"\npwd = a + "d82Lm"',
    "pwd: >-\n  Zx9!k\n  d82Lm\nname: x",
]
CLEAN = [
    'title = "Zx9!kd82Lm"',
    'pwd = "changeme1A"',
    "pwd = read_it(Zx9)",
    'pwd = ""\nother = "Zx9!kd82Lm"',
    "pwd: |\n  a few words of prose\nname: x",
    'pwd = "not closed\nnext line',
    "the auth: nobody knows",
]


def literals(text):
    return [text[a:b] for kind, a, b in secret_spans(text) if kind == "literal"]


@pytest.mark.parametrize("text", FOUND)
def test_found(text):
    assert literals(text) == [VALUE]


@pytest.mark.parametrize("text", JOINED)
def test_joined_from_parts(text):
    assert literals(text) == [VALUE[:5], VALUE[5:]]


@pytest.mark.parametrize("text", CLEAN)
def test_clean(text):
    assert literals(text) == []


def test_any_text_keeps_its_pattern_spans():
    """Random pieces of syntax: nothing breaks, and the patterns' spans are those of a plain
    search for each."""
    pieces = ["token", "api_key", "pwd", " ", "=", ":", '"', "'", '"""', "(", ")", "+", "\n", "|", ",", "AKIA0123456789ABCD", "a1" * 20, VALUE, "é"]
    rng = random.Random(9)
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 25)))
        expected = [("assign", *m.span()) for m in assign.finditer(text) if len(m[1]) >= 8]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        spans = secret_spans(text)
        assert sorted(s for s in spans if s[0] != "literal") == sorted(expected)


def test_time_is_linear_in_the_text():
    for piece in ('pwd = "', "pwd = a + ", 'pwd = """', "pwd: |\n ", "(" * 9, 'x("pwd", ', "pwd = f(", string.ascii_letters):
        secret_spans(piece * 20_000)
