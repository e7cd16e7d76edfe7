"""Synthetic training examples for the secret tagger, for use with an unlabelled corpus.

Real secrets are too rare and too sensitive to train on. Instead, random strings in common
credential formats are injected into corpus passages and generated config and code, along with
similar-looking non-secrets as hard negatives. No value here is or ever was a real credential.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, substring, xxhash64

from meterline.llm.secret_scan import Example

# In a template, <x:8-12> expands to 8 to 12 random characters from alphabet x.
_ALPHABETS = {
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "d": string.digits,
    "h": string.digits + "abcdef",
    "H": string.digits + "ABCDEF",
    "l": string.ascii_lowercase + string.digits,
    "U": string.ascii_uppercase + string.digits,
    "m": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "u": string.ascii_letters + string.digits + "-_",
}
# Keys that are secrets regardless of context.
_API_KEY_TEMPLATES = (
    "ghp_<m:36>",
    "glpat-<u:20>",
    "sk-<m:32-48>",
    "sk_live_<m:24>",
    "xoxb-<d:11>-<d:12>-<m:24>",
    "AIza<u:35>",
    "ASIA<U:16>",
    "<a:2-4>_<m:28-40>",
    "eyJ<u:17-33>.eyJ<u:30-60>.<u:43>",
    "<b:40>",
    "<b:42>==",
    "<m:24-64>",
)
# Values that are only identifiable as secrets from their context.
_PASSWORD_TEMPLATES = (
    "<m:10-20>",
    "<l:12-32>",
    "<A:1><a:4-8><d:2-4>",
    "<h:20-64>",
    "<H:20-64>",
)
_SECRET_NAMES = (
    "password passwd pwd passphrase secret token api_key apikey access_key private_key "
    "client_secret auth_token db_pass credentials"
).split()
# The {} placeholder is filled with a password or an API key.
_SECRET_CONTEXT_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "postgres://<a:4-8>:{}@<a:4-8>.example.org/<a:4>",
    "https://<a:4-8>:{}@<a:4-8>.example.com",
    "the password is {}",
    "login --password {}",
    "X-Api-Key: {}",
)
_NON_SECRET_TEMPLATES = (
    "<h:8>-<h:4>-<h:4>-<h:4>-<h:12>",
    "<a:2-9>.<d:2>@<a:4><d:1>.example.com",
    "<A:2-9>.<d:2>@<A:4><d:1>.EXAMPLE.ORG",
    "<d:1-3>.<d:1-3>.<d:1-3>.<d:1-3>",
    "+<d:1-2> (<d:3>) <d:3>-<d:4>",
    "<d:4>-<d:2>-<d:2>T<d:2>:<d:2>:<d:2>Z",
    "<d:1-19>",
    "<d:16>",
    "<A:2><d:18-20>",
    "v<d:1>.<d:1-2>.<d:1>-rc<d:1>",
    "<h:7-10>",
    "#<H:6>",
    "https://www.<a:4-10>.example.org/<a:2-8>/<d:3-6>?<a:3-6>=<a:3-8>",
    "/usr/<a:3-6>/<a:4-8><d:1>/<a:4-9>.<a:2-3>",
    "<a:3-6><A:1><a:3-8><A:1><a:3-8>",
    "<A:1><a:3-8><A:1><a:3-8><A:1><a:3-8><A:1><a:3-8>",
    "<A:3-8>_<A:3-8>",
    "<A:3-5>-<A:1><a:4-7>-<d:1>.<d:1>",
    "<A:8-40>",
    "<a:12-48>",
    "<A:1><a:12-40>",
    "<a:3-6><d:1-3>",
    "true",
)
_PLACEHOLDERS = (
    "${<A:4-8>_<A:3-8>}",
    "None",
    "null",
    "********",
    "os.environ",
    "get_<a:4-8>()",
)
_NON_SECRET_NAMES = (
    "id name host url path version user email commit timeout region format".split()
)
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    "{}: {}",
    '{} = "{}"',
    "{}='{}'",
    '"{}": "{}",',
    "export {}={}",
)
_CODE_TEMPLATES = (
    "if (<a:3-8> > <d:1-3>) {",
    "}",
    "return <a:3-8>.<a:3-8>(<a:1-5>);",
    "import <a:3-9>",
)

_TEMPLATE_FIELD_PATTERN = re.compile(r"<(\w):(\d+)(?:-(\d+))?>")
# A long word containing a digit could be a real secret, which would be left unlabelled.
_POSSIBLE_SECRET_PATTERN = r"(?=[\w+/-]{12})[\w+/-]{0,11}\d"
_PASSAGE_CHARS = 400
# Delimits each secret while an example is being assembled.
_SPAN_MARKER = "\0"


def build_training_examples(
    docs: DataFrame, max_examples: int = 1_200, seed: int = 0
) -> list[Example]:
    """Build ``max_examples`` labelled examples from up to that many short passages of ``text``."""
    text_hash = xxhash64(lit(seed), "text")
    start = pmod(text_hash, greatest(F.length("text") - _PASSAGE_CHARS, lit(1))) + 1
    # Downsample first so that each task does not send a full sample to the global limit.
    is_sampled = pmod(text_hash, max(docs.count(), 1)) < 2 * max_examples
    candidates = docs.filter(is_sampled & (col("text") != "")).select(
        text_hash.alias("draw"),
        substring("text", start, _PASSAGE_CHARS).alias("passage"),
    )
    sample = (
        candidates.distinct().orderBy("draw", "passage").limit(max_examples).collect()
    )
    return synthesize_examples(
        [text for _, text in sample if not re.search(_POSSIBLE_SECRET_PATTERN, text)],
        max_examples,
        seed,
    )


def synthesize_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` labelled examples of prose (from ``passages``), config files and code."""
    rng = random.Random(seed)
    examples = []
    for _ in range(count):
        lines = [_random_line(rng) for _ in range(rng.randint(1, 4))]
        if passages and rng.random() < 0.6:
            parts = rng.choice(passages).replace(_SPAN_MARKER, "").split(" ")
            for line in lines[: rng.randint(0, 2)]:
                parts.insert(
                    rng.randint(0, len(parts)), line + rng.choice(["", "", ".", ","])
                )
            examples.append(_parse_marked_example(" ".join(parts)))
        else:
            lines += [
                _fill_random_template(rng, _CODE_TEMPLATES)
                for _ in range(rng.choice([0, 0, 2, 4]))
            ]
            examples.append(
                _parse_marked_example("\n".join(rng.sample(lines, len(lines))))
            )
    return examples


def _random_line(rng: random.Random) -> str:
    def make_marked_secret(templates: Sequence[str]) -> str:
        return _SPAN_MARKER + _fill_random_template(rng, templates) + _SPAN_MARKER

    def make_assignment(names: Sequence[str], value: str) -> str:
        name = rng.choice(names)
        return rng.choice(_ASSIGNMENT_TEMPLATES).format(
            rng.choice([name, name.upper()]), value
        )

    secret = make_marked_secret(
        rng.choice([_API_KEY_TEMPLATES, _PASSWORD_TEMPLATES, _PASSWORD_TEMPLATES])
    )
    lines_and_weights = [
        (make_marked_secret(_API_KEY_TEMPLATES), 3),
        (make_assignment(_SECRET_NAMES, secret), 4),
        (_fill_random_template(rng, _SECRET_CONTEXT_TEMPLATES).format(secret), 2),
        (make_assignment(_SECRET_NAMES, _fill_random_template(rng, _PLACEHOLDERS)), 1),
        (rng.choice(_SECRET_NAMES), 1),
        (
            make_assignment(
                _NON_SECRET_NAMES, _fill_random_template(rng, _NON_SECRET_TEMPLATES)
            ),
            4,
        ),
        (_fill_random_template(rng, _NON_SECRET_TEMPLATES), 5),
    ]
    return rng.choices(*zip(*lines_and_weights))[0]


def _fill_random_template(rng: random.Random, templates: Sequence[str]) -> str:
    def expand_field(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    return _TEMPLATE_FIELD_PATTERN.sub(expand_field, rng.choice(templates))


def _parse_marked_example(marked_text: str) -> Example:
    offsets = [
        marker.start() - i
        for i, marker in enumerate(re.finditer(_SPAN_MARKER, marked_text))
    ]
    return Example(
        marked_text.replace(_SPAN_MARKER, ""), list(zip(offsets[::2], offsets[1::2]))
    )
