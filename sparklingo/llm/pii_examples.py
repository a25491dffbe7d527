"""Labelled training data for the PII model, made by inserting synthetic entities into corpus text.

Real PII is rarely labelled, and a model should not memorise it, so every value is generated
randomly from a template. In a template, `#` is a digit, `^` is an uppercase letter, and `{Word}`
and `{word}` are words from the corpus. Other placeholders are keys of `_PLACEHOLDER_VALUES` or
`_ALPHABETS`. Alphabet placeholders accept an optional length, as in `{hex:8}`.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from random import Random

from sparklingo.llm.semi_crf import Example, Span

# Maps each entity kind to its context templates and its value templates.
_ENTITY_TEMPLATES = {
    "account": (
        [
            "{}",
            "{}",
            "{}",
            "card {}",
            "card number: {}",
            "account {}",
            "IBAN {}",
            "SSN: {}",
        ],
        [
            "################",
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
            "###-##-####",
            "^^## #### #### #### #### ##",
            "^^####################",
        ],
    ),
    "address": (
        ["{}", "{}", "lives at {}", "address: {}", "ship to {}"],
        [
            "{number} {Word} {street}",
            "{number} {Word} {Word} {street}",
            "{number} {Word} {street}, {Word}, ^^ #####",
            "{number} rue {Word}, ##### {Word}",
            "Calle {Word} {number}, ##### {Word}",
            "{Word} Straße {number}, ##### {Word}",
        ],
    ),
    "contact": (
        [
            "{}",
            "{}",
            "{}",
            "call {}",
            "phone: {}",
            "Tel. {}",
            "write to {}",
            "contact: {}",
        ],
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+# (###) ###-####",
            "+## ### #######",
            "0# ## ## ## ##",
            "0### #######",
            "{word}@{word}.{domain}",
            "{word}.{word}@{word}.{domain}",
            "{word}.{number}@{word}#.{word}.{domain}",
            "{word} at {word} dot {domain}",
            "{word} [at] {word} [dot] {domain}",
            "{word}(at){word}.{domain}",
        ],
    ),
    "name": (
        [
            "{title} {}",
            "{title}. {}",
            "my name is {}",
            "Name: {}",
            "Dear {},",
            "Sincerely, {}",
        ],
        [
            *(
                "{Word} {Word}",
                "{Word} {Word}",
                "{Word} ^. {Word}",
                "{Word} {Word}-{Word}",
            ),
            *(
                "{Word}",
                "{given} {family}",
                "{given} {family}",
                "{given} {middle} {family}",
            ),
        ],
    ),
    "secret": (
        [
            '{key} = "{}"',
            "{key} = '{}'",
            '"{key}": "{}"',
            "{key}: {}",
            "{key}={}",
            "Bearer {}",
        ],
        [
            *("{hex}", "{hex}", "{HEX}", "{BASE36}", "{base62}", "{word}_{base62}"),
            "{scope}{base62}",
            "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}",
            "eyJ{base62}.eyJ{base62}.{base64url}",
            "eyJ{base62}.eyJ{base62}.{piece}{dash}{base64url}",
            "eyJ{base62}.eyJ{base62}{dash}{piece}.{base64url}",
            "{base64}{padding}",
        ],
    ),
}
# Templates for values that resemble entities but are not PII.
_HARD_NEGATIVES = [
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#.#",
        "#.#.",
        "##%",
        "$###.##",
        "#,###,###",
        "##:##",
    ),
    *(
        "20##-0#-1#",
        "1#/0#/20##",
        "19##-20##",
        "#.##.#",
        "##.###.#.###",
        "###.##.###.##",
    ),
    *(
        "version #",
        "Version #.#",
        "page ###",
        "ISBN 978-#-###-#####-#",
        "^^ ^^-^^ #.#",
        "^^^",
    ),
    *(
        "{Word} {Word}",
        "{Word} {Word} {Word}",
        "^^^ {Word} {Word} {Word}",
        "{Word}. {Word}",
    ),
    *(
        "{number} {Word} {word}",
        "{Word} {street}",
        "{word}: {word}",
        '{word} = "{word}"',
    ),
    *(
        "commit {hex}",
        "sha256: {hex}",
        "the {key} {word}",
        "www.{word}.{domain}",
        "{word}#",
    ),
    *(
        "{word} at {word}",
        "{word} | {word} |",
        "{WORD}!! {WORD}!!",
        "{word}*** {word}%%%",
    ),
    *("{heading} {heading}", "{heading} {heading} {heading}"),
]
_REPEATABLE_TOKENS = ["at", "dot", "{domain}", "{street}", "{number}", "{particle}"]
_PLACEHOLDER_VALUES = {
    "domain": ["com", "org", "net", "de", "fr"],
    "street": ["Street", "Avenue", "Road", "Lane", "Drive", "Boulevard"],
    "key": [
        "token",
        "password",
        "secret",
        "api_key",
        "access_token",
        "TOKEN",
        "API_KEY",
    ],
    "title": "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora".split(),
    "number": ["#", "##", "##", "###", "####"],
    "given": ["{Word}", "{Word} {Word}", "{Word}-{Word}", "^. ^."],
    "middle": ["{Word}", "^.", "^. ^."],
    "family": ["{surname}", "{surname}", "{particle} {surname}"],
    "surname": ["{Word}", "{Word}", "{Word}-{Word}", "O'{Word}"],
    "particle": ["van", "von", "de", "van der", "de la"],
    "heading": ["{Word} {Word} {Word} {Word}", "{Word} {Word} {Word} {Word} {Word}"],
    "scope": [
        "sk_live_",
        "sk_test_",
        "{word}_{word}_",
        "{word}-{word}-",
        "{word}-{id}-{id}-",
    ],
    "id": ["##########", "############"],
    "base64url": [
        "{base62}",
        "{piece}{dash}{piece}",
        "{piece}{dash}{piece}{dash}{piece}",
    ],
    "base64": [
        "{base62}",
        "{base62}{sign}{piece}",
        "{piece}{sign}{piece}{sign}{base62}",
    ],
    "piece": [
        f"{{base62:{length}}}" for length in (1, 2, 3, 4, 5, 7, 9, 11, 14, 18, 24, 36)
    ],
    "dash": ["-", "_"],
    "sign": ["+", "/"],
    "padding": ["", "=", "=="],
}
# Words in a class share model weights and distinguish a span's shape from that of ordinary words.
WORD_CLASSES = [
    ["at"],
    ["dot"],
    *(_PLACEHOLDER_VALUES[name] for name in ("domain", "street", "title")),
]
_ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "BASE36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_letters,
}
_FALLBACK_TEXT = (
    "Some plain words, for a corpus that has none. They carry the examples instead."
)


def generate_synthetic_examples(
    background_texts: Sequence[str], n_examples: int, seed: int = 0
) -> Iterator[Example]:
    """Yield snippets of `background_texts`, each with up to two entities or hard negatives added.

    `background_texts` must not contain PII.
    """
    rng = Random(seed)
    lines = [line.split() for line in background_texts if line.split()] or [
        _FALLBACK_TEXT.split()
    ]
    # Build entities from rarer words so the model does not learn to tag common words as names.
    word_counts = Counter(
        word for line in lines for word in line if word.isalpha() and word.islower()
    )
    rare_words = [
        word for word, _ in word_counts.most_common()[len(word_counts) // 4 :]
    ]
    vocabulary = [word for word in rare_words if 2 < len(word) < 20] or ["word"]

    def resolve_placeholder(match: re.Match) -> str:
        if match[1] in _PLACEHOLDER_VALUES:
            return render_template(rng.choice(_PLACEHOLDER_VALUES[match[1]]))
        if match[1] in _ALPHABETS:
            length = int(match[2] or rng.choice([20, 32, 40, 64]))
            return "".join(rng.choices(_ALPHABETS[match[1]], k=length))
        word = rng.choice(vocabulary)
        return {"word": word, "Word": word.capitalize(), "WORD": word.upper()}[match[1]]

    def render_template(template: str) -> str:
        wildcard_chars = {"#": string.digits, "^": string.ascii_uppercase}
        expanded = re.sub(r"\{(\w+)(?::(\d+))?\}", resolve_placeholder, template)
        return re.sub(
            "[#^]", lambda match: rng.choice(wildcard_chars[match[0]]), expanded
        )

    def sample_background(max_words: int) -> str:
        line = rng.choice(lines)
        start = rng.randrange(len(line))
        return "".join(
            f"{word} " for word in line[start : start + rng.randint(0, max_words)]
        )

    def repeat_random_token() -> str:
        """Repeat one token, as spam pages do, so repetition alone does not signal an entity."""
        word = rng.choice(
            [
                render_template(rng.choice(_REPEATABLE_TOKENS)),
                rng.choice(rng.choice(lines)),
            ]
        )
        return f"{rng.choice([word, word.capitalize(), word.upper()])} " * rng.randint(
            2, 16
        )

    for _ in range(n_examples):
        n_insertions = rng.choice([0, 0, 1, 1, 2, 2])
        text = sample_background(6) + (
            ""
            if n_insertions
            else rng.choice([sample_background(24), repeat_random_token()])
        )
        spans = []
        for _ in range(n_insertions):
            kind = rng.choice([*_ENTITY_TEMPLATES, None, None])
            context_templates, value_templates = _ENTITY_TEMPLATES.get(
                kind, (["{}"], _HARD_NEGATIVES)
            )
            prefix, suffix = render_template(rng.choice(context_templates)).split("{}")
            value, start = render_template(rng.choice(value_templates)), len(
                text + prefix
            )
            spans += [Span(kind, start, start + len(value))] if kind else []
            separator = rng.choice([" ", " ", " ", ". ", ", ", "! "])
            text += prefix + value + suffix + separator + sample_background(4)
        yield Example(text, spans)
