"""Data augmentation for the secret model: synthetic secrets and hard negatives in real text.

Rule-based labels only cover what the rules already detect, so these examples expose the network to
other secret formats. All values are randomly generated, and none is a real credential.
"""

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from millrace.llm.secret_patterns import CANDIDATE, Finding

# Template syntax: {x8-16} is 8 to 16 characters of alphabet x, {w} a word, {W} a capitalised word.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "c": string.ascii_lowercase,
    "d": string.digits,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "l": string.ascii_lowercase + string.digits,
    "U": string.ascii_uppercase + string.digits,
    "u": string.ascii_letters + string.digits + "-_",
}
_PLACEHOLDER = re.compile(r"\{(\w)(?:(\d+)(?:-(\d+))?)?\}")

# Common formats of keys and tokens.
_SECRET_TEMPLATES = (
    "{a20-48} {a16-24} {b40} {b22}== {b43}= {u32-64} {l24-40} {U20-32} {H32-64} ghp_{a36}"
    " sk-{a32-48} sk_live_{a24} xoxb-{d12}-{a24} AIza{u35} eyJ{u17}.eyJ{u30}.{u43} {w}_{a24-40}"
    " {w}={c16-32} {w}://{w}:{a10-20}@{w}.org"
).split()

# Hard negatives: addresses, numbers, dates, identifiers and paths that match the candidate pattern.
_BENIGN_TEMPLATES = (
    "{w}.{d1-4}@{w}{d1}.example.com {w}.{w}{d1-2}@{w}.org {d13-19} {d4}-{d4}-{d4}-{d4} {d3}-{d4}"
    " +{d1-2}-{d3}-{d3}-{d4} {d1-3}.{d1-3}.{d1-3}.{d1-3} 20{d2}-{d2}-{d2} 20{d2}-{d2}-{d2}T{d2}"
    " {h8}-{h4}-{h4}-{h4}-{h12} {h8-12} {w}{W}{W} {W}{W}{d1-2} {w}_{w}_{d1-4} {w}{d2-4} {d5-9}.{d2}"
    " v{d1}.{d1-2}.{d1-2}-{w} /{w}/{w}{d1}/{w}.txt https://{w}.example.org/{w}/{d3-6} {U2-4}-{d4-8}"
    " {w}={w}{w}{w} {w}{w}{w}"
).split()

_SECRET_PREFIXES = ("Bearer ", "key: ", "auth=", 'credential "', "pwd ")
_BENIGN_PREFIXES = ("id: ", "ref=", 'name "', "see ", "(")
_PLAIN_TEXT = "the report was sent to every member of the team before the value changed"


def generate_synthetic_findings(
    snippets: Sequence[str], count: int, seed: int
) -> Iterator[tuple[Finding, bool]]:
    """Yield labelled findings from ``count`` texts built from snippets, half with a secret."""
    rng = Random(seed)
    snippet_words = [snippet.split() for snippet in (_PLAIN_TEXT, *snippets)]
    vocabulary = re.findall("[a-z]{3,12}", " ".join((_PLAIN_TEXT, *snippets)))

    def fill_placeholder(placeholder: re.Match) -> str:
        kind, min_length, max_length = placeholder.groups()
        if min_length:
            length = rng.randint(int(min_length), int(max_length or min_length))
            return "".join(rng.choices(_ALPHABETS[kind], k=length))
        word = rng.choice(vocabulary if rng.random() < 0.7 else _PLAIN_TEXT.split())
        return word.capitalize() if kind == "W" else word

    for i in range(count):
        is_secret = i % 2 == 0
        token = _PLACEHOLDER.sub(
            fill_placeholder,
            rng.choice(_SECRET_TEMPLATES if is_secret else _BENIGN_TEMPLATES),
        )
        if rng.random() < 0.3:
            token = (
                rng.choice(_SECRET_PREFIXES if is_secret else _BENIGN_PREFIXES) + token
            )
        if rng.random() < 0.05:
            token = token.upper()
        words = rng.choice(snippet_words)
        insert_pos = rng.randint(0, len(words))
        before = "".join(word + " " for word in words[:insert_pos])
        text = " ".join([before + token, *words[insert_pos:]])
        for match in CANDIDATE.finditer(text, len(before)):
            if match.start() < len(before) + len(token):
                yield Finding.of(match), is_secret
