"""Pure-Python reference implementation of per-delivery processing, used to verify the Spark jobs."""

import csv
import gzip
import hashlib
import io
import re
import statistics
import zipfile
import zlib
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from tests.samples import MEMBERS, TITLE_FILES
from tests.support import read_stored_rows


def whole(text):
    return int(text) if re.fullmatch(r"[+-]?[0-9]{1,18}", text) else None


def decimal(text):
    return float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None


def parse_int32(text):
    number = whole((text or "").strip())
    return number if number is not None and abs(number) < 2**31 else None


def load(data_dir: str) -> list["Delivery"]:
    files_by_delivery = defaultdict(dict)
    for file in read_stored_rows(data_dir, "landed_files"):
        files_by_delivery[file["delivery_id"]][file["file_name"]] = file["content"]
    return [
        Delivery(
            row["delivery_id"],
            (row["declared_ratings"], row["declared_movies"]),
            files_by_delivery[row["delivery_id"]],
        )
        for row in read_stored_rows(data_dir, "deliveries")
    ]


@dataclass
class Delivery:
    id: int
    declared: tuple[int, int]
    files: dict[str, bytes]

    @cached_property
    def members(self) -> dict[str, bytes | None] | None:
        try:
            archive = zipfile.ZipFile(io.BytesIO(self.files["catalog.zip"]))
        except zipfile.BadZipFile:
            return None
        members = {}
        for name in archive.namelist():
            try:
                members[name] = archive.read(name)
            except (zipfile.BadZipFile, zlib.error):
                members[name] = None
        return members

    @property
    def missing_files(self) -> int:
        return sum(
            not self.files.get(n)
            for n in ("catalog.zip", "catalog.zip.md5", *TITLE_FILES)
        )

    @cached_property
    def status(self) -> str:
        if self.missing_files:
            return "missing_file"
        digest = hashlib.md5(self.files["catalog.zip"]).hexdigest().encode()
        if self.files["catalog.zip.md5"].lower().split()[:1] != [digest]:
            return "bad_checksum"
        if self.members is None or None in self.members.values():
            return "damaged_archive"
        if MEMBERS.keys() - self.members.keys():
            return "missing_member"
        try:
            headers_valid = all(
                gzip.decompress(self.files[n])[:7] == b"tconst\t" for n in TITLE_FILES
            )
        except (OSError, EOFError, zlib.error):
            headers_valid = False
        return "ok" if headers_valid else "bad_header"

    def member_audit(self) -> list[tuple]:
        if "catalog.zip" not in self.files:
            return []
        if self.members is None:
            return [
                (self.id, name, True, "unreadable_archive", None) for name in MEMBERS
            ]
        audit = dict.fromkeys(MEMBERS, ("missing", None))
        for name, content in self.members.items():
            audit[name] = ("damaged", None) if content is None else ("ok", len(content))
        return [
            (self.id, name, name in MEMBERS, *state) for name, state in audit.items()
        ]

    def lines(self, name: str) -> list[str]:
        content = (
            gzip.decompress(self.files[name])
            if name in TITLE_FILES
            else self.members[name]
        )
        lines = re.split(r"\r?\n", content.decode())
        return lines[:-1] if lines[-1] == "" else lines

    def records(self, name: str, *parsers) -> list[tuple]:
        records = []
        for line in filter(None, self.lines(name)[1:]):
            fields = (
                line.split("\t") if name in TITLE_FILES else next(csv.reader([line]))
            )
            padded = zip(parsers, fields + [""] * len(parsers))
            records.append(
                tuple(None if f in ("", "\\N") else parse(f) for parse, f in padded)
            )
        return records

    @cached_property
    def ratings(self):
        return self.records("catalog/ratings.csv", whole, whole, decimal, whole)

    @cached_property
    def movies(self):
        return self.records("catalog/movies.csv", whole, str, str)

    @cached_property
    def links(self):
        return self.records("catalog/links.csv", whole, str, str)

    @cached_property
    def basics(self):
        return self.records("title.basics.tsv.gz", *[str] * 9)

    @cached_property
    def scores(self):
        return self.records("title.ratings.tsv.gz", str, decimal, whole)

    @cached_property
    def valid(self):
        return [
            r for r in self.ratings if None not in r and 0.5 <= r[2] <= 5 and r[3] > 0
        ]

    @cached_property
    def dimension(self) -> list[tuple]:
        def get_min_attributes(records, movie_id):
            candidates = [record[1:] for record in records if record[0] == movie_id]
            return min(
                candidates,
                key=lambda pair: [v or "" for v in pair],
                default=(None, None),
            )

        dimension = []
        for movie_id in {movie[0] for movie in self.movies}:
            title, genres = get_min_attributes(self.movies, movie_id)
            imdb_id, tmdb_id = get_min_attributes(
                self.links if movie_id is not None else [], movie_id
            )
            tconst = imdb_id and "tt" + imdb_id.rjust(7, "0")
            basics = [(b[5], b[7]) for b in self.basics if tconst and b[0] == tconst]
            scores = [
                score[1:] for score in self.scores if tconst and score[0] == tconst
            ]
            year_match = re.search(r"\(([0-9]{4})\)$", (title or "").rstrip())
            unmatched = [(None, None)]
            for (year, runtime), score in product(
                basics or unmatched, scores or unmatched
            ):
                year = parse_int32(year) or (year_match and int(year_match[1]))
                movie_fields = (movie_id, title, genres, imdb_id, tmdb_id, tconst)
                dimension.append((*movie_fields, year, parse_int32(runtime), *score))
        return dimension

    def gate(self) -> tuple:
        num_raw = len(self.ratings)
        num_valid = len(self.valid)
        num_movies = len(self.dimension)
        num_imdb_rated = sum(movie[8] is not None for movie in self.dimension)
        failures = {
            "rating_total": num_raw != self.declared[0],
            "invalid_ratings": num_valid < num_raw,
            "movie_total": num_movies != self.declared[1],
            "no_imdb_ratings": num_imdb_rated == 0,
        }
        status = next((name for name, failed in failures.items() if failed), "ok")
        return (
            self.id,
            num_raw,
            num_valid,
            num_raw - num_valid,
            num_movies,
            num_imdb_rated,
            status,
        )

    def published_metrics(self) -> list[tuple]:
        movie_ids = {m[0] for m in self.dimension}
        rated_ids = {rating[1] for rating in self.valid}
        genres = {
            g
            for m in self.dimension
            if m[0] in rated_ids and m[2]
            for g in m[2].split("|")
        }
        passes_checks = (
            self.gate()[-1] == "ok"
            and len(movie_ids) == len(self.dimension)
            and rated_ids <= movie_ids
            and any(movie[6] for movie in self.dimension)
            and genres - {"(no genres listed)"}
        )
        metrics = []
        for movie in self.dimension if passes_checks else []:
            movie_ratings = [
                rating[2] for rating in self.valid if rating[1] == movie[0]
            ]
            mean = statistics.fmean(movie_ratings) if movie_ratings else None
            stddev = statistics.stdev(movie_ratings) if len(movie_ratings) > 1 else None
            metrics.append((self.id, *movie, len(movie_ratings) or None, mean, stddev))
        return metrics
