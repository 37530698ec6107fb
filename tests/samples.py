"""Builders for raw test rows. All films, names, URLs and corrupt bytes are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile

from tests.support import make_timestamp

NAN = float("nan")
AWARD_HEADER = b"id,year,category,film,nominee,won\n"


def chart(*films, caption="Highest-grossing films", css_class="wikitable") -> str:
    """Build an HTML box office table with one row per (rank, title, gross, year) tuple."""
    body = "".join(
        f"<tr><td>{rank}</td><td>1</td><th><i>{title}</i></th><td>{gross}</td><td>{year}</td></tr>"
        for rank, title, gross, year in films
    )
    header = (
        "<tr><th>Rank</th><th>Peak</th><th>Title</th><th>Gross</th><th>Year</th></tr>"
    )
    return (
        f'<table class="{css_class}"><caption>{caption}</caption>{header}{body}</table>'
    )


def page(page_id: int, html: str) -> tuple:
    return (
        page_id,
        f"https://charts.example/{page_id}",
        make_timestamp(page_id % 28 + 1),
        html,
    )


def binding(imdb_id, entity_id, country=None) -> dict:
    fields = {
        "imdb": {"value": imdb_id},
        "film": {"value": f"http://entities.example/entity/{entity_id}"},
    }
    return fields | ({} if country is None else {"countryLabel": {"value": country}})


def make_response(response_id: int, requested_ids: list, payload: list | str) -> tuple:
    body = (
        payload
        if isinstance(payload, str)
        else json.dumps({"results": {"bindings": payload}})
    )
    return (
        f"r{response_id}.json",
        f"https://entities.example/{response_id}",
        make_timestamp(response_id),
        requested_ids,
        body,
    )


def make_award_file(
    file_id: int, records: bytes, header=AWARD_HEADER, min_rows=1, pinned=None
) -> tuple:
    content = header + records
    pinned = pinned or hashlib.sha256(content).hexdigest()
    return (
        file_id,
        f"https://awards.example/{file_id}",
        make_timestamp(file_id),
        pinned,
        min_rows,
        content,
    )


def make_zip(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


MEMBERS = {
    "catalog/ratings.csv": b"u,m,r,t\n1,1,4.0,1000\n2,1,3.0,2000\n",
    "catalog/movies.csv": b"id,title,genres\n1,Tide (1999),Drama\n2,Ember,Comedy\n",
    "catalog/links.csv": b"id,imdb,tmdb\n1,0000042,7\n",
    "catalog/tags.csv": b"u,m,tag,t\n",
}
TITLE_FILES = {
    "title.ratings.tsv.gz": b"tconst\tscore\tvotes\ntt0000042\t7.5\t10\n",
    "title.basics.tsv.gz": b"tconst\ttype\ntt0000042\tmovie\tTide\tTide\t0\t1999\t\\N\t90\tDrama\n",
}


def make_delivery_files(delivery_id: int, contents=None, files=None) -> list[tuple]:
    """Build the landed file rows for a valid delivery with two ratings and two movies.

    `contents` overrides ZIP members or title files before compression, and `files` overrides
    entire landed files. A value of None omits that ZIP member or landed file.
    """
    contents = MEMBERS | TITLE_FILES | (contents or {})
    members = {
        name: content
        for name, content in contents.items()
        if name not in TITLE_FILES and content is not None
    }
    archive = (files or {}).get("catalog.zip") or make_zip(members)
    landed_files = {
        "catalog.zip": archive,
        "catalog.zip.md5": hashlib.md5(archive).hexdigest().upper().encode()
        + b" *catalog.zip\r\n",
        **{name: gzip.compress(contents[name]) for name in TITLE_FILES},
    } | (files or {})
    return [
        (f"landing/{delivery_id}/{name}", delivery_id, name, make_timestamp(1), content)
        for name, content in landed_files.items()
        if content is not None
    ]


def basics(tconst: str, start_year, runtime) -> tuple:
    return tconst, "movie", "A", "A", "0", start_year, None, runtime, "Drama"


def make_batch_response(
    batch_index: int, requested_ids: list, payload: list | str
) -> tuple:
    """Build a response row with the file name that the entity lookup assigns to the batch."""
    digest = hashlib.sha256("\n".join(requested_ids).encode()).hexdigest()[:12]
    return (
        f"wikidata_{batch_index:03d}_{digest}.json",
        *make_response(batch_index + 1, requested_ids, payload)[1:],
    )


def make_clean_tables() -> dict[str, list[tuple]]:
    bindings = [binding("tt0000042", "Q1", "Norland")]
    return {
        "ratings": [
            (1, 1, 3.0, 946684799),
            (2, 1, 5.0, 946684800),
            (1, 2, 4.0, 1600000000),
        ],
        "movies": [
            (1, "Tide (1999)", "Drama|Comedy"),
            (2, "Ember (2005)", "Drama"),
            (3, "Ash", None),
        ],
        "links": [(1, "42", "7"), (2, "43", "8")],
        "title_basics": [basics("tt0000042", "1999", "90")],
        "title_ratings": [("tt0000042", 7.5, 2000), ("tt0000043", 6.0, 1000)],
        "gross_pages": [
            page(1, chart((1, "Tide", "$9", 1999), (2, "Unheard Of", "$5", 2001)))
        ],
        "entity_responses": [
            make_batch_response(0, ["tt0000042", "tt0000043"], bindings)
        ],
        "award_files": [make_award_file(1, b"1,2000,Picture,Tide,Ann,1\n")],
    }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "ratings": _make_edge_case_ratings(),
        "movies": [
            (1, "Tide (1999)", "Drama|Drama| Drama||comedy"),
            (1, "Tide (1999)", "Thriller"),
            (2, "Ember Road (2005)", "Drama|(no genres listed)"),
            (3, "Twin Peak (2001)", "(no genres listed)"),
            (4, "TWIN peak! (2001)", None),
            (5, None, "Comedy"),
            (5, "Named Later (2002)", "Drama"),
            (6, "Spaced Out (1999) ", "Comedy"),
            (7, "クロ (2010)", "Comedy|Drama"),
            (8, "Old Glory (1978)", "Drama"),
            (9, 'He said "hi", \\ ok (1979)', "Drama"),
            (10, "Amélie İz (2001)", "Comedy"),
            (11, "Years (2001-2003)", "Drama"),
            (12, "Ember Road (2005)", "Comedy"),
            (13, None, None),
            (14, "Line\nbreak (2004)\n", "Drama"),
            (-15, "Negative Space (1985)", "Drama"),
            (2**62, "Far Far Away (2023)", "Comedy"),
        ],
        "links": [
            (1, "42", "100"),
            (1, "43", None),
            (2, "12345678", ""),
            (3, None, "300"),
            (3, "1", "300"),
            (4, "0000044", ""),
            (5, "45 ", "300"),
            (6, "0000042", "600"),
            (7, "47", "600"),
            (8, "48", None),
            (9, "49", None),
            (10, "50.0", None),
            (12, "52", None),
            (-15, "55", None),
            (99, "99", "100"),
        ],
        "title_basics": [
            basics("tt0000042", " 1999\t", "+90"),
            basics("tt12345678", "c. 2005", "99999999999"),
            basics("tt0000047", None, "90.5"),
            basics("tt0000052", "2006", "-1"),
            basics("tt0000055", "-5", "0"),
            basics("tt0000777", "2000", "80"),
        ],
        "title_ratings": [
            ("tt0000042", 7.5, 2000),
            ("tt12345678", None, 1000),
            ("tt0000044", 6.0, None),
            ("tt0000047", 8.0, 0),
            ("tt0000048", 5.5, 5000),
            ("tt0000049", 6.5, 1000),
            ("tt0000052", 9.0, 1500),
        ],
        "title_rating_updates": [
            ("tt0000042", 7.6, 2100, make_timestamp(12)),
            ("tt0000042", 7.5, 2000, make_timestamp(9)),
            ("tt0000042", 7.5, 2000, make_timestamp(10, 7)),
            ("tt0000042", 7.5, 2000, make_timestamp(13)),
            ("tt0000042", 9.9, None, make_timestamp(13)),
            ("tt0000044", None, None, make_timestamp(2)),
            ("tt0000044", None, None, make_timestamp(3)),
            ("tt0000900", 5.0, 5, make_timestamp(1)),
            ("tt0000900", 5.0, 5, make_timestamp(1)),
            ("tt0000900", 5.1, 5, make_timestamp(1)),
        ],
        "gross_pages": _make_edge_case_pages(),
        "entity_responses": _make_edge_case_responses(),
        "award_files": _make_edge_case_award_files(),
        "deliveries": [(1, make_timestamp(1), 2, 2), (2, make_timestamp(1), 0, 0)],
        "landed_files": make_delivery_files(1, files={"leftover.tmp": b""}),
    }


def _make_edge_case_ratings() -> list[tuple]:
    bulk_ratings = [
        (i % 400, movie_id, (i * movie_id % 9 + 1) / 2, 900_000_000 + i * 700_001)
        for movie_id, num_ratings in (
            (1, 1200),
            (2, 1000),
            (6, 999),
            (9, 130),
            (12, 1001),
            (77, 110),
        )
        for i in range(num_ratings)
    ]
    return [
        *bulk_ratings,
        *[(1, 7, 3.3, 946684799)] * 3,
        (2, 8, 0.5, 946684800),
        (2, 8, 5.0, 946684800),
        (3, 11, 3.25, 1710037800),
        (3, 5, 4.0, 1),
        (2**62, 2**62, 4.5, 1577836800),
        (-1, -15, 2.0, 1577836799),
        (None, 1, 4.0, 5),
        (1, None, 4.0, 5),
        (1, 1, None, 5),
        (1, 1, NAN, 5),
        (1, 1, 0.4, 5),
        (1, 1, float("inf"), 5),
        (1, 1, 4.0, None),
        (1, 1, 4.0, 0),
        (None, None, None, None),
    ]


def _make_edge_case_pages() -> list[tuple]:
    films = [
        ("2.", "Twin Peak&#160;&dagger;", "<sup>T</sup>$2,500,000,000", "2001[a]"),
        ("1<sup>a</sup>", "TIDE *", "US$&nbsp;900 ($5 again)", "12 May 1999"),
        ("3rd", "Skipped", "$1", 2000),
        (3, "シロ", "$7", 2010),
        (4, "Embar Roads", "$6", 2004),
        (5, "Ember <!-- x -->Road", "$5", 2007),
        (6, 'He said "hi", \\ ok', "$4", 1979),
        (7, "シロ", "$3", 1990),
        (8, "Too Rich", "$99,999,999,999,999,999,999", 2000),
        (9, "†", "$1", 2000),
        (10, "No Year", "$1", "19999"),
    ]
    ignored_tables = (
        chart((1, "Decoy", "$1", 2000), css_class="wikitable-old")
        + f"<!-- {chart()} -->"
    )
    return [
        page(
            1, f"<script>var t = '{chart()}';</script>{ignored_tables}{chart(*films)}"
        ),
        page(
            2, chart(*[(rank, "Tide", f"${rank}", 1999) for rank in range(12, 0, -1)])
        ),
        page(3, chart((1, "Tie", "$1", 2000), (1, "Tie", "$1", 2000))),
        page(4, chart()),
        page(5, ""),
    ]


def _make_edge_case_responses() -> list[tuple]:
    tide_id, ember_id = "tt0000042", "tt12345678"
    return [
        make_response(
            2,
            [tide_id, tide_id, ember_id, "tt0000047"],
            [
                binding(tide_id, "Q9", "Norland"),
                binding(tide_id, "Q10", "Norland"),
                binding(tide_id, "Q10", " Östmark ;Zed"),
                binding(tide_id, "Q10", ""),
                binding(ember_id, "Q2"),
            ],
        ),
        make_response(
            3, [tide_id, "tt0000048"], [binding(tide_id, "Q9", "Norland")] * 2
        ),
        make_response(
            4, ["tt0000048", "tt0000777"], [binding("tt0000048", "Q3", "Zed")]
        ),
        make_response(5, ["tt0000049"], [binding("tt0000049", "Q4", " ; ")]),
        make_response(10, [tide_id], []),
        make_response(1, [tide_id], [binding(ember_id, "Q5", "Foreign")]),
        make_response(11, [tide_id], [binding(tide_id, "P5", "Nowhere")]),
        make_response(12, [tide_id, None], []),
        make_response(13, [tide_id], '{"results": {"bindings": []}'),
        make_response(14, [tide_id], '{"results": {"bindings": [{}]}}],"x":[1'),
        make_response(
            15, [tide_id], '{"results": {"bindings": [{}]}}],"complete":true}'
        ),
        make_response(16, [tide_id], '{"results": {"bindings": [{}]}},{}]'),
    ]


def _make_edge_case_award_files() -> list[tuple]:
    records = (
        b"1,2000,Picture,Tide,Ren\xe9e,1\r\n\r\n"
        b'2, 2000 ,"Script, Original",\xc2\xa0Tide ,Ren\xc3\xa9e,0\r\n'
        b'3,2000,Picture,TIDE,"Two\r\nlines",0\n4,2000,Honorary,  ,Ann,1,extra\n'
        b'5,1979,Picture,Old Glory,\x81,1\n6,1980,Picture,"He said ""hi"", \\ ok",,0\n'
        b"7,2002,Picture,Twin Peak,Bo,0\n8,2002,Picture,Amlie Iz,Cy,1\n"
        b"9,2006,Picture,Ember Roda,Di,0"
    )
    return [
        make_award_file(1, records, header=b"\xef\xbb\xbf" + AWARD_HEADER),
        make_award_file(2, b"1,2000,Picture,Tide,Ren\xc3\xa9e,1\n"),
        make_award_file(3, b"1,2000,Picture,Tide,Ann,1\n01,2000,Picture,Tide,Ann,1\n"),
        make_award_file(4, b"1,2000,Picture\n"),
        make_award_file(5, b"", header=b""),
        make_award_file(6, b"", min_rows=0),
    ]
