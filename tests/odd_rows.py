"""Generators for small test tables with a high density of edge cases.

All texts, including the corrupted ones, are synthetic.
"""

import math
from datetime import UTC, datetime, timedelta
from random import Random

from shelfmark.conventions import SPLITS

LEVEL_SIZES = (12, 3, 3, 2, 2)
ENCODER_WIDTH = 64

TEXTS = [
    *(None, "", " ", "NA", "null", "0012", "1E5", "#hash"),
    *(
        "PAN",
        "pan",
        "PAN ",
        " PAN",
        "P4N",
        "CAF\u00c9",
        "CAFE\u0301",
        "LECHE ENTERA 1,5L",
    ),
    *(
        'SAY "CHEESE"',
        '"',
        "BACK\\SLASH\\",
        "TWO\nLINES",
        "CR\r\nLF",
        "TAB\tBED",
        "NUL\x00L",
    ),
    *(
        "ZERO\u200bWIDTH",
        "NO\u00a0BREAK",
        "\u67da\u9234PAN",
        "\U0001f34b",
        "\uff2c\ufffdX",
    ),
    *("a\u2260b+c", "[UNK] ##an", "a" * 100, "a" * 101, "pan leche " * 400),
]
CODES = [
    *(None, "", "0", "01", "010", "0102", "0103", "010203", "01020304", "0102030405"),
    *(
        "0102030406",
        "010203040506",
        "02",
        "0201",
        "XX",
        "01zz",
        "01  ",
        "\U0001f34b1",
        'a"\n,',
    ),
]
SOURCES = [None, "", "Manual", "Manual", "Catalog"]
SOURCES += ["OCRClassification"] * 3 + ["ocrclassification "]
GROUPS = [None, 1, 2, -3]
TIMESTAMPS = [
    datetime(2024, 10, 1, tzinfo=UTC) + timedelta(seconds=offset)
    for offset in (-9_000_000, -1, 0, 86_399, 86_400)
]

# Records from a manual export. Most are intentionally malformed.
EXPORT_RECORDS = [
    "\ufeffmapping_group_id,verified_ocr_value_id,text,code,source,ocr_value_id,sum_receipts",
    "1,2,PAN,0102,Manual,,3",
    "1,2,PAN,0102,Manual,,3",
    '"1","+2"," A ""B"", C\n","01","NULL","",-0',
    'NULL,,NA,"""NULL""",back\\,007,9223372036854775807',
    '1,2,"' + 'x""' * 20_000 + '",01,Manual,,3',
    ",,,,,,",
    "",
    "1,2,PAN,01,Manual,3",
    "1,2,1,5L,01,Manual,,3",
    '1,2,"OPEN,01,Manual,,3',
    '1,2,12" PIZZA,01,Manual,,3',
    '1,2,"PAN" ,01,Manual,,3',
    "1,2,PAN,01,Manual,,3\n",
    "1,2,PAN,01,Manual,,3\r",
    '1,2,PAN,01,Manual,,"3\n"',
    "1,2,PAN,01,Manual,, 3",
    "1,1.2E+10,PAN,01,Manual,,3",
    "1,2,PAN,01,Manual,,9223372036854775808",
    "1,2,PAN,01,Manual,,-9223372036854775808",
    "\u0661,2,PAN,01,Manual,,3",
    "mapping_group_id,verified_ocr_value_id,text,code,source,ocr_value_id,sum_receipts",
]


def make_checkpoint_tables() -> dict[str, list[tuple]]:
    """Generate vocabulary, encoder and head tables with non-contiguous IDs and shuffled rows."""
    rng = Random(1)
    labels, heads, input_dim = [], [], ENCODER_WIDTH
    for level, size in enumerate(LEVEL_SIZES, 1):
        for cat in [*(f"{level + i:02d}" for i in range(size - 1)), "UNKNOWN"]:
            label_id = 3 * len(labels) + 5
            labels.append((level, cat, label_id))
            heads.append((label_id, rng.gauss(0, 1), _random_values(rng, input_dim)))
        input_dim += size
    letters = "abcdeilnprt15"
    tokens = [
        *letters,
        *(f"##{letter}" for letter in letters),
        "[SEP]",
        "[UNK]",
        "[PAD]",
        "[CLS]",
    ]
    tokens += ["pan", "lec", "leche", "##an", "##afe", ",", '"', "=", "#", "\u67da"]
    word_pieces = [
        (7 * i + 2, token, _random_values(rng, ENCODER_WIDTH))
        for i, token in enumerate(tokens)
    ]
    tables = {"saved_labels": labels, "head_weights": heads, "word_pieces": word_pieces}
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def make_tables(seed: int = 2) -> dict[str, list[tuple]]:
    """Generate all test tables except the model checkpoint tables."""
    rng = Random(seed)
    choice = rng.choice
    text_ids = [None, *range(12)]
    counts = [None, 0, -4, 1, 7, 2**32]
    observations = [
        tuple(
            map(
                choice,
                (GROUPS, text_ids, TEXTS, CODES, SOURCES, counts, [None, *TIMESTAMPS]),
            )
        )
        for _ in range(900)
    ]
    reviews = [
        tuple(
            map(
                choice, (text_ids, GROUPS, [None, None, "", "ana"], [None, *TIMESTAMPS])
            )
        )
        for _ in range(70)
    ]
    samples = [
        (7 * i - 500, choice([*SPLITS, "train"]), choice(TEXTS), *_random_targets(rng))
        for i in rng.sample(range(900), 700)
    ]
    return {
        "sub_ocrs": observations + observations[:60],
        "classified_ocrs": reviews + reviews[:5],
        "fuzzy_mappings": _make_mappings(rng),
        "taxonomy": _make_sheet(rng),
        "export_lines": [
            (line_no + 50, "export.csv", line_no, record)
            for line_no, record in enumerate(EXPORT_RECORDS, 1)
        ],
        "labelled_samples": samples,
        "encoder_features": _make_features(rng),
        "eval_scores": _make_scores(rng),
        "training_logs": _make_logs(rng),
    }


def _random_values(rng: Random, count: int) -> list[float]:
    return [rng.randint(-64, 64) / 64 for _ in range(count)]


def _random_targets(rng: Random) -> list[int]:
    return [rng.randrange(size) for size in LEVEL_SIZES]


def _make_mappings(rng: Random) -> list[tuple]:
    choice, ids = rng.choice, [None, *range(90)]
    edges = [(choice(ids), choice(ids)) for _ in range(120)]
    edges += [(node_id, node_id + 1) for node_id in range(100, 170)]
    edges += [
        (200, 201),
        (201, 202),
        (202, 203),
        (203, 200),
        (199, 200),
        (300, 300),
        (301, 300),
    ]
    return [
        (row_id, variant_id, choice(TEXTS), correct_id, choice(TEXTS))
        for row_id, (variant_id, correct_id) in zip(
            rng.sample(range(999), len(edges)), edges
        )
    ]


def _make_sheet(rng: Random) -> list[tuple]:
    rows = [(0,)]
    for row_id in rng.sample(range(1, 99), 60):
        leaf_code = "".join(
            f"0{rng.randint(level, level + 1)}" for level in range(1, 6)
        )
        cells = []
        for level in range(1, rng.randint(1, 5) + 1):
            code = leaf_code[: 2 * level] if rng.random() < 0.8 else rng.choice(CODES)
            cells += [
                code,
                rng.choice([None, "", " ", "Food", "Food", 'Milk, "fresh"\n']),
            ]
        rows.append((row_id, *cells))
    return rows


def _make_features(rng: Random) -> list[tuple]:
    rows = [
        (
            feature_id,
            rng.choice([*SPLITS, "train"]),
            _random_targets(rng),
            rng.choice([None, [0.0] * 24, *[_random_values(rng, 24)] * 4]),
            rng.choice(
                [
                    None,
                    *([_random_values(rng, 4) for _ in range(n)] for n in (1, 5, 32)),
                ]
            ),
        )
        for feature_id in range(-5, 75)
    ]
    return rows + rows[:10]


def _make_scores(rng: Random) -> list[tuple]:
    rows = []
    for case_id in range(420):
        split = rng.choice([*SPLITS, "train"])
        group = rng.choice(GROUPS)
        for model in rng.sample(["a", "B", "c", "\u00e9"], rng.randint(1, 4)):
            targets = _random_targets(rng)
            logits = [
                rng.choices([-0.0, 0.0, 1.0, -2.5], k=size) for size in LEVEL_SIZES
            ]
            for level_logits, target in zip(logits, targets):
                level_logits[target] = rng.choice([1.0, 3.0, 3.0, 3.0, 1000.0, -1000.0])
            if rng.random() < 0.1:
                rng.choice(logits)[-1] = rng.choice([math.nan, math.inf, -math.inf])
            logits = logits if rng.random() < 0.95 else None
            rows.append(
                (case_id, model, split, group, targets, logits, rng.choice(TIMESTAMPS))
            )
    return [
        *rows,
        *rows[:40],
        (1, "never scored", "train", 1, [0] * 5, None, TIMESTAMPS[0]),
    ]


def _make_logs(rng: Random) -> list[tuple]:
    choice = rng.choice
    return [
        (
            log_id,
            *(
                choice([1, 2, 3]),
                choice([0, 1, 2, 5]),
                choice(SPLITS),
                choice([0, 1]),
                choice([4, 8]),
            ),
            choice([None, None, math.nan, 0.5, 1.25, 3.0, 7.5]),
            choice([None, [4, 3, 2, 1, 0], [4, 4, 4, 4, 4]]),
            choice(TIMESTAMPS),
        )
        for log_id in rng.sample(range(999), 220)
    ]
