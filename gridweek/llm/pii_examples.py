"""A small synthetic training set for the PII tagger, for users without labelled spans of their own.

Examples are generated from templates for common PII formats and for hard negatives that only resemble PII.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from gridweek.llm.pii_patterns import is_card

N_EXAMPLES = 2000

# Template placeholders: w is a word, W a capitalised word, l a letter, # a digit, N a digit from 2 to 9,
# C the first digit of a card number, h a hex digit and o an octet (0 to 255).
TEMPLATES = {
    "email": [
        *("w@w.w", "w.w@w.w", "w.##@w#.w.w", "W.W@w.w", "w_w#@w-w.w", "w+w@w.w.w"),
        *("w [at] w.w", "w [AT] w [DOT] w"),
    ],
    "ip": [
        "o.o.o.o",
        "o.o.o.o",
        "o.o.o.o",
        "hhhh:hhh:hhhh:h:hh:hhhh:hhh:hhhh",
        "hhhh:hhh::hhhh:hhh:hhhh",
    ],
    "card": [
        *(
            "N###############",
            "N###############",
            "N##############",
            "N###-####-####-####",
            "N###.####.####.####",
        ),
        *(
            "C### #### #### ####",
            "C### #### #### ####",
            "C### #### #### ####",
            "3### ###### #####",
        ),
    ],
    "phone": [
        *(
            "+1 (###) ###-####",
            "+1 (###) ###-####",
            "(###) ###-####",
            "N##-###-####",
            "N##.###.####",
        ),
        *("+## ## #### ####", "+1-###-###-####", "+###########", "0## #### ####"),
        *(
            "N## ### ####",
            "N## ### ####",
            "1-N##-###-####",
            "0#### ######",
            "0# ## ## ## ##",
        ),
    ],
    None: [
        *(
            "################",
            "################",
            "##############",
            "####-####-####-####",
        ),
        *(
            "19## 19## 20## 20##",
            "20## 20## 20## 20##",
            "1### 2### 4### 8###",
            "### ### ### ###",
            "## ## ## ## ##",
        ),
        *(
            "##/##",
            "##/##",
            "##/####",
            "###",
            "ll. ###-###-####",
            "W-###-###-####",
            "###-###-####-##",
            "1## ### ####",
        ),
        *(
            "o.o.o",
            "9##.o.o.o",
            "o.o.7##.o",
            "o.4##.o.o",
            "o.o.o.8##",
            "v#.#.##",
            "#.#",
            "o.o.o.o.o",
        ),
        *(
            "####-##-##",
            "##/##/####",
            "##.##.####",
            "##:##",
            "##:##:##",
            "####-####",
            "###-###",
            "(####)",
            "(###)",
        ),
        *(
            "#",
            "##",
            "###",
            "####",
            "######",
            "#########",
            "$#,###.##",
            "##%",
            "+#",
            "+##.#%",
            "+# ###",
            "### ### ##",
        ),
        *("@w", "w @ ##", "w@w", "w.w", "w://w.w.w/w/###"),
        *("[#]", "[w]", "(c) ####", "W-W-W: W-#.#", "W ###-#-##-#####-#"),
        *(
            'w = "' + "h" * 40 + '"',
            "h" * 32,
            "hhhhhhhh-hhhh-hhhh-hhhh-hhhhhhhhhhhh",
            "w_w=" + "h" * 16,
        ),
    ],
}


def generate_labelled_examples(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate lines of random words mixed with labelled synthetic PII and hard negatives."""
    rng = random.Random(seed)
    rows = [(doc_id, *_generate_example(rng)) for doc_id in range(N_EXAMPLES)]
    spans_schema = "array<struct<kind: string, start: long, end: long>>"
    return spark.createDataFrame(
        rows, f"doc_id long, text string, spans {spans_schema}"
    )


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    noise_rate = rng.choice([0.0, 0.0, 0.0, 0.1, 1.0])
    use_uppercase = rng.random() < 0.1
    text, spans = "", []
    for _ in range(rng.randint(1, 12)):
        kind, template = None, rng.choice("wwwwW")
        if rng.random() < 0.3:
            kind = rng.choice([*TEMPLATES, None, None, None])
            template = rng.choice(TEMPLATES[kind])
        value = _fill_template(template, rng)
        while "h" not in template and is_card(value) != (kind == "card"):
            value = _fill_template(template, rng)
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        suffix = rng.choice(["", "", "", "", ",", "."])
        if rng.random() < noise_rate:
            suffix += rng.choice(["", " "]) + rng.choice("!?#$%&*|~=") * rng.randint(
                1, 3
            )
        text += (value.upper() if use_uppercase else value) + suffix + " "
    return text.rstrip(), spans


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        return "".join(
            rng.choices(string.ascii_lowercase + "éüñ", k=rng.randint(1, 11))
        )

    generators = {
        "w": generate_word,
        "W": lambda: generate_word().capitalize(),
        "#": lambda: rng.choice(string.digits),
        "l": lambda: rng.choice(string.ascii_lowercase),
        "C": lambda: rng.choice("3456"),
        "N": lambda: rng.choice(string.digits[2:]),
        "h": lambda: rng.choice("0123456789abcdef"),
        "o": lambda: str(rng.randrange(rng.choice([10, 100, 256, 256, 256]))),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
