"""Edge-case test data for every input table. All names, quotes and corrupt files are synthetic."""

import struct
from datetime import date, datetime, timedelta
from math import inf, nan

import numpy as np

from featurelab.sources.schemas import VENDOR_QUOTE

_rng = np.random.default_rng(7)

MONDAY = datetime(2024, 11, 18, 10)
EXPIRY = date(2024, 12, 18)


def at(minutes):
    return MONDAY + timedelta(minutes=minutes)


PASSENGERS = [
    (
        1,
        "train",
        1,
        1,
        'Vale, "Ada" \\',
        "female",
        12.0,
        0,
        0,
        "007",
        10.0,
        "C23 C25 C27",
        "C",
    ),
    (2, "train", 0, 2, "two\nlines", "male", nan, 0, None, " 1 ", inf, "F G171", "S"),
    (
        3,
        "train",
        1,
        3,
        "carriage\r\nreturn\r",
        "female ",
        60.0,
        0,
        0,
        "",
        30.0,
        "F",
        "s",
    ),
    (4, "train", None, None, "  padded  ", None, 4.0, 2, 1, None, None, None, None),
    (5, "train", 2, 10, '"', "Male", -inf, 1, 0, "nan", 20.0, "nan", ""),
    (
        6,
        "train",
        0,
        2,
        "é" * 9000,
        "male",
        70.5,
        0,
        0,
        '""',
        20.0,
        "  T  c188 C201/203",
        "Q",
    ),
    (7, "train", 1, 2, "passenger_id", "female", 7.0, 1, 1, "#1", 0.0, "D", "C"),
    (
        8,
        "train",
        0,
        1,
        "bare\rreturn",
        "male",
        33.0,
        0,
        0,
        '\\"',
        7.5,
        "B1234567890123456789 B3",
        "😀",
    ),
    (9, "train", 0, 3, "tab\tand,comma", "male", 33.0, 0, 0, "\n", 7.5, "E3\n", "～"),
    (20, "test", 1, 1, "", "female", None, 0, 0, "x", 99.0, "F G171", "X"),
    (21, "test", None, 3, None, "male", 61.0, 0, 0, "x", 99.0, "", "S"),
    (
        22,
        "test",
        None,
        3,
        "null",
        "female",
        1.0,
        None,
        3,
        "x",
        nan,
        "A999999999999999999 A999999999999999997",
        "Q",
    ),
    (
        -3,
        "Spare/ü",
        None,
        1,
        "no numbers at all",
        "male",
        None,
        None,
        None,
        "y",
        None,
        " B5",
        "C",
    ),
]

BASE_QUOTE = dict.fromkeys(
    (name for name, dtype in VENDOR_QUOTE.items() if dtype == "double"), 0.5
) | {
    "ticker": "AAA",
    "quote_unixtime": 1000,
    "quote_readtime": MONDAY,
    "quote_date": MONDAY.date(),
    "underlying_last": 160.0,
    "expire_date": EXPIRY,
    "expire_unix": 2000,
    "dte": 30.0,
    "c_size": "1 x 2",
    "c_rho": None,
    "strike": 165.0,
    "p_size": "3 x 4",
    "p_last": 8.0,
    "p_iv": 0.3,
    "p_delta": 0.1,
}

_QUOTE_OVERRIDES = [
    {},
    {"p_last": 8.5},
    {"dte": 0.0, "p_last": 0.02, "quote_unixtime": 1001, "quote_date": EXPIRY},
    {"dte": 0.0, "p_last": 0.01, "quote_unixtime": 1002},
    {"dte": -1.0, "p_bid": nan, "quote_unixtime": 1003},
    {"dte": 59.99, "underlying_last": None, "quote_unixtime": None},
    {"dte": 60.0, "underlying_last": inf, "strike": 170.0},
    {"dte": nan, "p_iv": 0.0, "strike": 170.0, "quote_unixtime": 1001},
    {"dte": -inf, "p_iv": -0.2, "strike": 175.0},
    {"dte": inf, "quote_date": None, "quote_unixtime": 1004},
    {"dte": 0.0, "p_last": nan, "strike": 170.0, "quote_unixtime": 1002},
    {"dte": 0.0, "p_last": inf, "strike": 175.0, "quote_unixtime": 1002},
    {"dte": 5.0, "strike": 175.0, "quote_unixtime": 1003, "underlying_last": 135.0},
    {"dte": 0.0, "strike": nan},
    {"dte": 3.0, "strike": nan},
    {"dte": 0.0, "expire_date": None},
    {"dte": 3.0, "expire_date": None, "p_volume": 1e12},
    {"ticker": "BBB", "p_last": 0.1, "p_iv": 1e-4},
    {"ticker": "BBB", "p_last": 0.1, "strike": 1.0, "p_iv": 40.0},
    {"ticker": "BBB", "p_last": 0.1, "strike": 0.0, "expire_date": date(2024, 12, 1)},
    {"ticker": "aaa", "underlying_last": -5.0, "p_last": None},
]
OPTION_HISTORY = [
    BASE_QUOTE | {"quote_id": 100 - 3 * i} | overrides
    for i, overrides in enumerate(_QUOTE_OVERRIDES)
]

VENDOR_HEADER = ", ".join(f"[{name.upper()}]" for name in VENDOR_QUOTE)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def vendor_line(**fields):
    values = BASE_QUOTE | fields
    return ", ".join(
        "" if values[name] is None else str(values[name]) for name in VENDOR_QUOTE
    )


_LINES = [
    BYTE_ORDER_MARK + VENDOR_HEADER + "\r",
    BYTE_ORDER_MARK + vendor_line(p_last="9.25") + "\r",
    None,
    "  \r",
    ",",
    " [QUOTE_UNIXTIME] , cut",
    vendor_line() + ",",
    vendor_line()[:70],
    vendor_line(
        strike="1.8e2",
        expire_date="2024/12/18",
        p_bid="$1.5",
        p_ask="-",
        p_iv="NaN",
        p_volume="1e999",
    ),
    vendor_line(
        strike="+.5",
        p_bid="5.",
        p_ask="1d",
        p_iv="0x10",
        p_volume="١٢",
        p_rho="Infinity",
        dte="",
    ),
    vendor_line(strike="7", dte="60", strike_distance_pct="0.5\n", p_last="\t1"),
    vendor_line(quote_unixtime="1" * 19),
    vendor_line(quote_unixtime="+1000"),
    vendor_line(expire_date="2023-02-29"),
    vendor_line(expire_date="2024-12/18"),
    vendor_line(expire_date="2024-1-8"),
    vendor_line(expire_date="0000-01-01"),
    vendor_line(expire_date="1500-03-01"),
    vendor_line(strike="#DIV/0!"),
]
OPTION_CSV_LINES = [
    (1, line_no, "AAA", at(0), line) for line_no, line in enumerate(_LINES, 1)
] + [
    (2, 1, "AAA", at(0), vendor_line(p_last="9.5")),
    (2, 2, "AAA", at(0), vendor_line(p_last="")),
    (3, 1, "AAA", at(-5), vendor_line(p_last="1")),
    (4, 1, "BBB", at(0), ""),
]

PUT_CHAINS = [
    ("AAA", EXPIRY, at(0), 165.0, 8.0, 7.9, 8.1, "1,204", "31.25%"),
    ("AAA", EXPIRY, at(0), 165.0, 8.0, 7.9, 8.1, "1,204", "31.25%"),
    ("AAA", EXPIRY, at(0), 170.0, nan, None, inf, " - ", " 1,131.25 % "),
    ("AAA", EXPIRY, at(0), 170.0, nan, None, inf, " - ", " 1,131.25 % "),
    ("AAA", EXPIRY, at(0), 175.0, nan, 1.0, 2.0, "1", "1%"),
    ("AAA", EXPIRY, at(0), 175.0, None, 1.0, 2.0, "1", "1%"),
    ("AAA", EXPIRY, at(0), 180.0, 1.0, 1.0, 2.0, "1", "1%"),
    ("AAA", EXPIRY, at(0), 180.0, 1.0, 1.0, 2.0, "1 ", "1%"),
    ("AAA", EXPIRY, at(60), 170.0, 12.0, 11.0, 13.0, None, "0.00%"),
    ("AAA", date(2024, 11, 15), at(0), 165.0, 5.0, 4.0, 6.0, "", "20%"),
    ("BBB", EXPIRY, at(0), 10.0, 1.0, 1.0, 1.0, "N/A", "N/A"),
    ("BBB", EXPIRY, at(30), nan, 1.0, 1.0, 1.0, "1", "1%"),
    ("BBB", EXPIRY, at(30), None, 1.0, 1.0, 1.0, "1", "1%"),
]

SPOT_PRICES = [
    ("AAA", at(-3000), 140.0),
    ("AAA", at(0.5), 159.0),
    ("AAA", at(0.5), 160.0),
    ("AAA", at(0.5), 160.0),
    ("AAA", at(2), nan),
    ("AAA", at(3), 0.0),
    ("AAA", at(61), 150.0),
    ("AAA", at(90), inf),
    ("BBB", at(0), None),
    ("BBB", at(1), -1.0),
]

PRICE_REQUESTS = [
    (1, at(0), "AAA", 2024, 12, 18, 165.0),
    (2, at(0.5), " aaa ", 2024, 12, 18, 165.0),
    (2, at(0.5), " aaa ", 2024, 12, 18, 165.0),
    (3, at(0.25), "AAA", 2024, 12, 18, 170.0),
    (4, at(5), "AAA", 2024, 12, 18, 175.0),
    (5, at(60), "AAA", 2024, 12, 18, 165.0),
    (6, at(7500), "AAA", 2024, 12, 18, 170.0),
    (7, at(-0.01), "AAA", 2024, 12, 18, 165.0),
    (8, at(5), "AAA", 2024, 11, 15, 165.0),
    (9, at(5), "BBB", 2024, 12, 18, 10.0),
    (10, at(31), "BBB", 2024, 12, 18, 10.0),
    (11, at(31), "BBB", 2024, 12, 18, nan),
    (12, at(5), None, 2024, 12, 18, 165.0),
    (13, at(5), "aßa", 2023, 2, 29, 165.0),
    (14, at(5), "", 2024, 11, 17, 165.0),
    (15, at(5), "AAA", 0, 1, 1, 165.0),
    (16, at(5), "AAA", 2**31 - 1, 13, -1, None),
    (17, at(7500), "AAA", 987, 10, 10, 165.0),
    (18, at(5), "AAA", 2024, None, 18, 165.0),
]


def _make_pixels(last_pixel=0):
    rows = _rng.integers(0, 256, (28, 28)).tolist()
    rows[-1][-1] = last_pixel
    return rows


_VALID_IMAGES = [
    (dataset, split, _make_pixels(), i % (10 if dataset == "digits" else 4))
    for dataset, split, count in (
        ("digits", "train", 12),
        ("digits", "test", 5),
        ("clothing", "train", 25),
    )
    for i in range(count)
]
_EDGE_CASE_IMAGES = [
    *(
        ("digits", "train", pixels, 1)
        for pixels in (None, [], [[0] * 784], [[0] * 28] * 27 + [None])
    ),
    ("digits", "train", [[0] * 27, [0] * 29] * 14, 1),
    *(
        ("digits", "test", _make_pixels(last_pixel), None)
        for last_pixel in (None, -1, -2, 256)
    ),
    *(("digits", "test", _make_pixels(), label) for label in (None, -1, 10)),
    ("digits", "Test ", [[0] * 28] * 28, 0),
    ("", "a/b", [[255] * 28] * 28, 0),
    ("clothing", "test", None, 9),
]
GREY_IMAGES = [
    (1000 - 7 * i, *image) for i, image in enumerate(_VALID_IMAGES + _EDGE_CASE_IMAGES)
]


def encode_bmp(image, top_first=False, bits=24, compression=0, gap=0):
    """Encode an RGB pixel array as a BMP file."""
    height, width, _ = image.shape
    rows = [
        row[:, ::-1].tobytes() + b"\xff" * (-3 * width % 4)
        for row in (image if top_first else image[::-1])
    ]
    info_header = struct.pack(
        "<IiiHHI20x", 40, width, -height if top_first else height, 1, bits, compression
    )
    body = info_header + bytes(gap) + b"".join(rows)
    return struct.pack("<2sI4xI", b"BM", 14 + len(body), 54 + gap) + body


def _random_photo(height, width):
    return _rng.integers(0, 256, (height, width, 3), np.uint8)


PHOTOS = {
    "train/cracked/a.bmp": _random_photo(5, 7),
    "train/intact/deeper folder/façade.v2.BMP": _random_photo(1, 1),
    "train/Zebra/large.bmp": _random_photo(301, 226),
    "valid/intact/b.bmp": _random_photo(3, 2),
    "valid//.bmp": _random_photo(2, 2),
    "test/cracked/c.bmp": _random_photo(16, 17),
    "test/intact/Ω.bmp": _random_photo(9, 4),
    "test/other/d.bmp": _random_photo(4, 9),
}
_VALID_BMP = encode_bmp(_random_photo(4, 5))
_FILES = {
    **{
        path: encode_bmp(PHOTOS[path], top_first=i % 3 == 0, gap=i % 2 * 6)
        for i, path in enumerate(PHOTOS)
    },
    "loose": _VALID_BMP,
    "train/e.bmp": _VALID_BMP,
    "Train/cracked/e.bmp": _VALID_BMP,
    "train/cracked.bmp/notes": b"notes",
    "train/cracked/e.bmp\n": _VALID_BMP,
    "test/cracked/null.bmp": None,
    "test/cracked/empty.bmp": b"",
    "test/cracked/header.bmp": _VALID_BMP[:20],
    "test/cracked/cut.bmp": _VALID_BMP[:-1],
    "test/cracked/magic.bmp": b"XX" + _VALID_BMP[2:],
    "test/cracked/huge.bmp": _VALID_BMP[:18]
    + struct.pack("<ii", 2**31 - 1, -(2**31))
    + _VALID_BMP[26:],
    "test/cracked/negative.bmp": _VALID_BMP[:18]
    + struct.pack("<ii", -1, 1)
    + _VALID_BMP[26:],
    "test/cracked/no pixels.bmp": _VALID_BMP[:18]
    + struct.pack("<ii", 0, 4)
    + _VALID_BMP[26:],
    "test/unseen/palette.bmp": encode_bmp(_random_photo(4, 4), bits=8),
    "test/cracked/packed.bmp": encode_bmp(_random_photo(4, 4), compression=1),
}
IMAGE_FILES = [
    (path, at(i), content) for i, (path, content) in enumerate(_FILES.items())
]

_POINTS = [
    *(("spiral", "train", *_rng.uniform(-0.3, 0.3, 2), i // 15) for i in range(45)),
    *(
        ("poly", ("train", "valid")[i % 2], *_rng.uniform(0.2, 0.7, 2), i // 2 % 2)
        for i in range(24)
    ),
    *(
        (dataset, "train", x0, 0.5, 1)
        for dataset in ("spiral", "poly")
        for x0 in (None, nan, inf)
    ),
    *(
        (dataset, "train", 0.9, 0.1, label)
        for dataset in ("spiral", "poly")
        for label in (None, -1, 3)
    ),
    ("poly", "other", 0.5, 0.5, 0),
]
PLANE_POINTS = [(3 * i, *point) for i, point in enumerate(_POINTS)][::-1]

VIDEOS = [
    (1, "u", "whole", "boat", 2, 6, 29.97),
    (2, "u", "breaks off", "in/out é", 3, 100, 0.5),
    (3, "u", "no frames", "Boat", 1, -1, nan),
    (4, "u", "no class", None, 1, 0, inf),
    (5, "u", "no spacing", "boat", 0, None, 0.0),
    (6, "u", None, "", 1, 2**53 + 1, None),
    (7, "u", "long class", "x" * 300, 5, 1, -3.0),
    (8, "u", "unreadable from the start", "boat", 1, 2, 1e300),
]
VIDEO_FRAMES = [
    *((1, frame_no, bytes([frame_no % 256])) for frame_no in (0, 0, 1, 4, 4, 5, 6, -2)),
    *(
        (2, frame_no, None if frame_no in (7, 11) else b"\xff" * frame_no)
        for frame_no in range(14)
    ),
    *((video_id, 0, b"\x00") for video_id in (4, 5, 6, 7, 99)),
    (8, 0, None),
    (8, 1, b"late"),
]


def make_network_rows(
    model, layer_sizes, hidden_activation="relu", last="linear", scale=1.0
):
    """Build the weight table rows for a randomly initialized network."""
    return [
        (
            model,
            layer,
            unit,
            hidden_activation if layer < len(layer_sizes) - 1 else last,
            _rng.normal() / 4,
            weights.tolist(),
        )
        for layer in range(1, len(layer_sizes))
        for unit, weights in enumerate(
            _rng.normal(
                0,
                scale / layer_sizes[layer - 1] ** 0.5,
                (layer_sizes[layer], layer_sizes[layer - 1]),
            )
        )
    ][::-1]


MODEL_WEIGHTS = [
    *make_network_rows("digits_sigmoid", (784, 5, 4, 10), "sigmoid"),
    *make_network_rows("digits_tanh", (784, 5, 4, 10), "tanh"),
    *make_network_rows("digits_relu", (784, 6, 6, 10), scale=30),
    *make_network_rows("poly_saved", (2, 6, 2)),
    *make_network_rows("poly_start", (2, 8, 8, 2)),
    *make_network_rows("spiral_start", (2, 7, 3)),
    *(
        row
        for name in "abc"
        for row in make_network_rows(
            f"backbone_{name}", (768, 4, 3), last="relu", scale=0.2
        )
    ),
    *(row for name in "bc" for row in make_network_rows(f"head_{name}", (3, 2))),
]

_PREMIUM_INPUTS = """p_0 underlying_last dte strike p_bid p_ask p_delta p_rho p_iv p_volume strike_distance_pct
    p_int_value put_up put_dn""".split()
PREMIUM_EXTENTS = [
    ("p_last", "target", 14, 0.5, 40.0),
    *(
        (name, "input", i, -1.0, -1.0 if name == "dte" else 20.0 + i)
        for i, name in enumerate(_PREMIUM_INPUTS)
    ),
]

FOREST_NODES = [
    (0, 0, "fare", 0.25, 7, 2, 0.5),
    (0, 2, "minor", 0.5, 1, 3, 0.5),
    *(
        (0, node, "leaf", 0.0, -1, -1, probability)
        for node, probability in ((1, 0.5), (3, 1.0), (7, 0.25))
    ),
    (1, 0, "leaf", 0.0, -1, -1, 0.5),
    *((tree, 0, "cabin_ps", 0.0, 2, 1, 0.0) for tree in (5, 6)),
    *(
        (tree, node, "leaf", 0.0, -1, -1, 1 / node)
        for tree in (5, 6)
        for node in (1, 2)
    ),
][::-1]

TABLES = {
    "passengers": PASSENGERS,
    "option_history": OPTION_HISTORY,
    "option_csv_lines": OPTION_CSV_LINES,
    "put_chains": PUT_CHAINS,
    "spot_prices": SPOT_PRICES,
    "price_requests": PRICE_REQUESTS,
    "grey_images": GREY_IMAGES,
    "image_files": IMAGE_FILES,
    "plane_points": PLANE_POINTS,
    "videos": VIDEOS,
    "video_frames": VIDEO_FRAMES,
    "model_weights": MODEL_WEIGHTS,
    "premium_weights": make_network_rows("premium_saved", (14, 9, 1)),
    "premium_extents": PREMIUM_EXTENTS,
    "forest_nodes": FOREST_NODES,
    "forest_preparation": [("fare", 10.0, 5.0, 25.0), ("age", 12.0, 0.0, 80.0)],
}
