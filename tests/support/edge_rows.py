"""Small tables of edge-case rows. All texts, chat turns and malformed files are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

EOS_ID = 50256
STOP_IDS = [27, 91, 68, 313, 62, 312, 91, 29]
HELLO = 15496
WORLD = 995
LINE_FEED = 198
HALF_A_CHARACTER = 127


def words(count: int) -> str:
    return " ".join(["w"] * count)


def timestamp_at(hours: float) -> datetime:
    return datetime(2026, 1, 31, tzinfo=UTC) + timedelta(hours=hours)


def make_record_json(number: int) -> str:
    return json.dumps(
        {"instruction": f"Task {number}", "input": "", "output": words(number % 7)}
    )


def corrupt_json_texts(texts, count: int) -> list[str]:
    """Return sampled texts with one or two random deletions or insertions of JSON punctuation.

    Texts with an escaped surrogate pair are excluded because a lone surrogate is invalid Unicode.
    """
    rng, corrupted = random.Random(0), []
    for text in rng.choices(
        [text for text in texts if text and "ud83d" not in text], k=count
    ):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'[]{}",:\\ 1e'])
                + text[pos + rng.randint(0, 2) :]
            )
        corrupted.append(text)
    return corrupted


EXAMPLES = [
    (None, "x", "y"),
    ("Name a color", "", "Red"),
    ("Name a color", "", "Red"),
    ("Name a color ", None, " Red"),
    ("Add these", "2 and 3", "5"),
    ("  Pad me ", None, " a  b "),
    ("   ", "x", "y"),
    ("", None, ""),
    ("Q", "x", None),
    ("Q", "x", "  "),
    (None, None, words(500)),
    ("Q", "\t", "\n"),
    ("a\xa0b\x1fc", "\N{IDEOGRAPHIC SPACE}", "x\N{ZERO WIDTH SPACE}y\x85z"),
    ("Echo {output} %s", "$1 \\d", "{}"),
    ("Null\x00byte", "\r\n", "caf\xe9 cafe\N{COMBINING ACUTE ACCENT} 日本語 😀"),
    ("Say <|endoftext|> twice", "<|eot_id|>", "<|endoftext|><|endoftext|>"),
    (words(9), "", words(400)),
    (words(9), "", "\n" + words(400) + "\n"),
    (words(10), "", words(401)),
    (words(10), words(3000), "ok"),
    ("Few words", "", "😀" * 1500),
    ("Both too long", "", words(2500)),
    *((words(count), "", "ok") for count in range(2015, 2021)),
    *(
        (
            f"Task {n % 9} {words(n % 3 * 6)}",
            words(n % 4),
            f"Answer {n} {words(n * 7 % 23)}",
        )
        for n in range(80)
    ),
]

JSON_TEXTS = [
    None,
    "",
    " \t",
    "\x0c",
    "\xa0",
    "[]",
    "[] x",
    "{}",
    "[{}]",
    "null",
    "7",
    "-",
    "true story",
    '"text"',
    '"cut',
    '""',
    "<html>",
    '{"instruction": "a", "output": "b"}',
    ' \t{"instruction": "a", "output": "b"} ',
    '{"instruction": "a", "output": "b"} x',
    '{"instruction": "a", "output": "b"},',
    '{"instruction": "a", "output": "b"}]',
    '{"instruction": "a", "output": "b"}}',
    '{"instruction": "a", "output": "b"}, "value": {}',
    '{"instruction": "a", "output": "b"}{"instruction": "c", "output": "d"}',
    '{"instruction": "a", "output": "b"}, {"instruction": "c", "output": "d"}]',
    '{"instruction": "a", "instruction": "b", "output": "c", "output": null}',
    '{"Instruction": "a", "output": "b", "meta": {"input": "]},{"}, "_parse_error": "x"}',
    '{"instruction": 5, "input": {"k":[1,true]}, "output": 2.5}',
    '{"instruction": 3.10, "input" : -1e3, "output":12345678.5}',
    '{"instruction": "say \\"output\\": 1.50", "output": 0.12345678901234567890}',
    '{"instruction": "2.50", "input": {"output":1.5}, "output": -1e999}',
    '{"instruction": "a", "output": 1.}',
    '{"instruction": "a", "output": 01.5}',
    '{"instruction": "line\N{LINE SEPARATOR}next\x85", "output": "\\"q\\" \\\\ \\n"}',
    json.dumps({"instruction": "é 😀 \x00", "output": "escaped"}),
    '{"instruction": "a", "output": "b',
    '{"instruction": "a", "output": "b",}',
    '{"instruction": "a\\q}',
    '{"instruction": "a\t}',
    '{"instruction": "a", "output": NaN}',
    "{'instruction': 'a', 'output': 'b'}",
    'ion": "a", "output": "b"}',
    '[{"instruction": "a", "output": "b"}, {"instruction": "a", "output": "b"}, {"input": ""}]',
    '[{"instruction": "a", "output": "b"}][{"instruction": "c", "output": "d"}]',
    '[{"instruction": "a", "output": "b"}, 7]',
    '[{"instruction": "a", "output": "b"}, 7] x',
    '[{"instruction": "a", "output": "b"}, null]',
    '[{"instruction": "a", "output": "b"}, ""]',
    '[[{"instruction": "a", "output": "b"}]]',
    '[{"instruction": "a", "output": "b"},]',
    '[{"instruction": "a", "output": "b"}',
    '[7, {"instruction": "a"',
]


def _make_json_array(numbers) -> str:
    return "[\n" + ",\n".join(map(make_record_json, numbers)) + "\n]\n"


_UPLOADS = [
    *((f"case/{n}.json", 0, text) for n, text in enumerate(JSON_TEXTS)),
    ("large.json", 0, _make_json_array(range(60))),
    ("lines.json", 0, make_record_json(1) + "\n" + make_record_json(2) + "\n"),
    ("replaced.json", 2, _make_json_array([1, 2])),
    ("replaced.json", 1, _make_json_array([3, 4, 5])),
    ("Replaced.json", 0, _make_json_array([6])),
    ("tied.json", 1, _make_json_array([8])),
    ("tied.json", 1, _make_json_array([9])),
    ("emptied.json", 1, _make_json_array([10, 11])),
    ("emptied.json", 3, "[]"),
    ("emptied.json", 2, _make_json_array([12])),
    ("broken-later.json", 1, _make_json_array([13])),
    ("broken-later.json", 2, "[{"),
]

REQUEST_BODIES = [
    *JSON_TEXTS[:12],
    '{"model": "steady", "prompt": "a"} x',
    '{"model": "steady", "prompt": "a"',
    '[{"model": "steady", "prompt": "a"}]',
    '{"model": "Steady", "prompt": "a", "stream": true}',
    '{"model": "steady ", "prompt": "a", "stream": "true"}',
    '{"model": 7, "prompt": 7, "stream": 0}',
    '{"model": "7", "prompt": "7", "stream": null}',
    '{"model": "steady", "prompt": ["a"]}',
    '{"prompt": {"k": 1, "k": 2}, "model": "steady", "stream": false}',
    '{"prompt": [{"k": 1, "k": 2}, "x"], "model": "steady", "stream": false}',
    '{"model": "steady", "prompt": "first", "prompt": {"k": 1, "k": 2}}',
    '{"model": "steady", "prompt": "{\\"k\\": 1}"}',
    '{"model": "steady", "prompt": "  "}',
    '{"model": "steady", "prompt": "\\t"}',
    '{"model": "steady", "Prompt": "a"}',
    '{"model": "gone", "model": "brief", "prompt": "a", "client": {"model": "x"}}',
    *(
        json.dumps(
            {"model": model, "prompt": f"Ask {n % 5} {words(n)}", "stream": False}
        )
        for model in ("steady", "brief", "warm", "hot", "unweighted")
        for n in range(12)
    ),
]

_ATTEMPTS = [
    (1, 1, [1, 2], [1, 2, HELLO, WORLD, EOS_ID]),
    (1, 3, [1, 2], None),
    (1, 0, [1, 2], [1, 2, WORLD]),
    (2, 1, [1], [9, HELLO, *STOP_IDS, WORLD, *STOP_IDS]),
    (2, 1, [1], [1, *STOP_IDS, HELLO]),
    (3, 1, None, [1, 2]),
    (4, 1, [1, 2, 3], [1]),
    (5, 1, [], []),
    (
        6,
        1,
        [EOS_ID, EOS_ID, 1],
        [EOS_ID, EOS_ID, 1, HELLO, EOS_ID, WORLD, -1, 50257, 2**31 - 1],
    ),
    (7, 1, [], [HELLO, HALF_A_CHARACTER]),
    (8, 1, [], [*STOP_IDS[:4], EOS_ID, *STOP_IDS[4:], HELLO]),
    (9, 1, [1], [1] + [WORLD] * 200),
    (9, 2, [1], [1] + [WORLD] * 199),
    (0, 1, [1], [1, HELLO]),
    (None, 1, [1], [1, HELLO]),
    (-(2**62), 1, [1], [1, HELLO]),
]


def _make_weight_rows(weight_set: str) -> list[tuple]:
    """Build weights with few token IDs and many ties. Some slots are empty; most match across sets."""
    rows = []
    for slot in range(251):
        rng = random.Random(f"{weight_set if slot % 5 == 0 else ''}{slot}")
        token_ids = rng.sample(
            [HELLO, WORLD, LINE_FEED, HALF_A_CHARACTER, 102, 13, 257, 262], 4
        )
        logits = {token_id: float(rng.randint(-1, 1)) for token_id in token_ids}
        logits |= {EOS_ID: 2.0} if slot % 120 == 7 else {}
        rows += [(weight_set, slot, *entry) for entry in logits.items() if slot != 100]
    return rows


_REQUESTS = [
    (2**40 + n, timestamp_at(n), body) for n, body in enumerate(REQUEST_BODIES)
]
_OUTPUTS = [
    (n, prompt, ("steady", "Steady")[n % 2], timestamp_at(hours), input_ids, output_ids)
    for n, (prompt, hours, input_ids, output_ids) in enumerate(_ATTEMPTS)
]

EDGE_ROWS = {
    "pretrained_model": [
        (
            n,
            8 if n == 50256 else -(n % 5) / 4,
            [n % 3 - 1, n % 7 / 8],
            [n % 11 / 8, n % 2 - 0.5],
        )
        for n in range(50257)
    ],
    "instruction_records": [
        (
            2**40 + 3 * n,
            (None, "a", "A", "")[n % 4],
            timestamp_at(n * 0.7 - 1) if n % 11 else None,
            *example,
        )
        for n, example in enumerate(EXAMPLES)
    ]
    + [
        (
            -5,
            "only rejects",
            datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
            None,
            None,
            None,
        )
    ],
    "raw_json_files": [
        (n, path, timestamp_at(h), text) for n, (path, h, text) in enumerate(_UPLOADS)
    ],
    "raw_json_lines": [
        (n, f"part-{n % 2}", line)
        for n, line in enumerate(
            [*JSON_TEXTS, *map(make_record_json, [*range(40), 1, 1])]
        )
    ],
    "conversations": [
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Hi"),
        (1, 2, "assistant", "Hello"),
        (1, 3, "user", "Hi"),
        (1, 4, "assistant", "Hello"),
        (1, 5, "user", "Unanswered"),
        (1, 9, "system", "A later system turn"),
        (1, 1023, "user", "Far on"),
        (1, 1024, "assistant", "Still here"),
        (1, 5000, "user", "Farther"),
        (1, 5001, "assistant", "Yes"),
        (2, 0, "user", "😀"),
        (2, 0, "user", "\N{REPLACEMENT CHARACTER}"),
        (2, 0, "user", None),
        (2, 1, "assistant", "b"),
        (2, 1, "assistant", "B"),
        (2, None, "system", "No turn"),
        (3, 0, "User", "Wrong case"),
        (3, 1, "assistant", "Orphan"),
        (3, 2, "user", "Answered too late"),
        (3, 3, None, "No role"),
        (3, 4, "assistant", "Late"),
        (4, 2**63 - 1, "user", "Last possible turn"),
        (4, -(2**63), "assistant", "First possible turn"),
    ],
    "documents": list(
        enumerate(
            [None, "", " ", words(2047), words(2048), words(2049), "x" + "😀" * 1100]
        )
    ),
    "prompts": [
        (n, timestamp_at(n), *example[:2]) for n, example in enumerate(EXAMPLES[:50])
    ],
    "request_log": _REQUESTS + _REQUESTS[::7],
    "model_outputs": _OUTPUTS + _OUTPUTS[::3],
    "served_models": [
        ("steady", "tuned", 0.0, 2048, "<|eot_id|>", "Be steady."),
        ("brief", "base", 0.0, 8, "\n", None),
        ("warm", "tuned", 0.7, 2048, "", ""),
        ("hot", "base", 3.0, 2048, None, "Be wild."),
        ("7", "base", 1e-300, 1, ".", None),
        ("unweighted", "missing", 0.0, 2048, None, None),
        ("idle", "base", 0.0, 2048, None, None),
    ],
    "model_weights": _make_weight_rows("base") + _make_weight_rows("tuned"),
}
