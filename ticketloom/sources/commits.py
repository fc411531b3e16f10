"""Atomic writes to a folder on any file system that Spark supports.

Each write goes to a new subfolder and is committed by creating an empty marker file. A job that fails
midway therefore leaves the previous data readable, and readers are isolated from writers. Nothing
is renamed or deleted; ``CommitLog.superseded`` lists the folders that a retention job may remove.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from typing import Literal, NamedTuple

from pyspark.sql import SparkSession

from ticketloom.sources.workspace import resolve_hadoop_path

COMMIT_COLUMN = "commit"
# Commit numbers per page. Markers are paginated so that readers list only the pages with live commits.
PAGE_COMMITS = 256
COMMIT_PAGE_PATTERN = re.compile(r"/_commits/(\d+)")
COMMIT_MARKER_PATTERN = re.compile(r"/_commits/\d+/(\d+)-(\d+)-(\w+)-(\w*)")


class Commit(NamedTuple):
    """A completed write that covers commit numbers ``since`` through ``number``."""

    number: int
    since: int
    name: str
    tag: str


class CommitLog:
    """Commit log for one folder. Commits are numbered in completion order."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._files, _ = resolve_hadoop_path(spark, self.path)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._array_text = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return list(self.newest_first())[::-1]

    def newest_first(self) -> Iterator[Commit]:
        """Yield commits newest first, listing pages lazily."""
        for page in self._pages():
            yield from self._page(page)

    def head(self) -> Commit | None:
        """Return the latest commit, or None if the log is empty."""
        return next(self.newest_first(), None)

    def live(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first. Raises if there are none."""
        live_commits, superseded_range = [], range(0)
        for page in self._pages():
            for commit in (
                () if page * PAGE_COMMITS in superseded_range else self._page(page)
            ):
                if commit.number not in superseded_range:
                    live_commits.append(commit)
                    if commit.since < commit.number:
                        superseded_range = range(commit.since, commit.number + 1)
        if not live_commits:
            raise FileNotFoundError(f"nothing has been saved at {self.path}")
        return live_commits[::-1]

    def superseded(self) -> list[str]:
        """Return the folders of commits that new readers no longer need."""
        commits = self.commits()
        live_commits = self.live()
        return [self.folder(commit) for commit in commits if commit not in live_commits]

    def folder(self, commit: Commit) -> str:
        """Return a commit's data folder. Spark reads the folder name as a partition column."""
        return f"{self.path}/{COMMIT_COLUMN}={commit.name}"

    def size(self, commit: Commit) -> int:
        """Return a commit's size in bytes."""
        return self._files.getContentSummary(
            self._hadoop_path(self.folder(commit))
        ).getLength()

    def publish(
        self,
        write_fn: Callable[[str], None],
        metadata: dict,
        replaces: Sequence[Commit] | Literal["all"],
        tag: str = "",
    ) -> None:
        """Call ``write_fn`` on a new folder, store ``metadata`` with it, and then commit it atomically.

        ``replaces`` is "all", empty, or a contiguous range of live commits. In the last case the new commit takes
        their position in the log, which preserves commits added concurrently by other jobs.
        """
        if not re.fullmatch(r"\w*", tag):
            raise ValueError(
                f"a tag has only letters, digits and underscores, unlike {tag!r}"
            )
        name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}"
        folder = f"{self.path}/{COMMIT_COLUMN}={name}"
        write_fn(folder)
        self._create(f"{folder}/_notes.json", json.dumps(metadata).encode())
        number = since = head.number + 1 if (head := self.head()) else 1
        if replaces == "all":
            since = 0
        elif replaces:
            number = replaces[-1].number
            since = replaces[0].since
        self._create(
            f"{self.path}/_commits/{number // PAGE_COMMITS}/{number:010d}-{since}-{name}-{tag}",
            b"",
        )

    def notes(self, commit: Commit) -> dict:
        """Read the metadata published with a commit."""
        stream = self._files.open(
            self._hadoop_path(f"{self.folder(commit)}/_notes.json")
        )
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _pages(self) -> list[int]:
        return sorted(
            map(int, COMMIT_PAGE_PATTERN.findall(self._listing("_commits"))),
            reverse=True,
        )

    def _page(self, page: int) -> list[Commit]:
        markers = COMMIT_MARKER_PATTERN.findall(self._listing(f"_commits/{page}"))
        commits = (
            Commit(int(number), int(since), name, tag)
            for number, since, name, tag in markers
        )
        return sorted(
            commits,
            key=lambda commit: (commit.number, -commit.since, commit.name),
            reverse=True,
        )

    def _listing(self, name: str) -> str:
        """Return a folder listing as a single string, which is much faster than one Py4J call per entry."""
        folder = self._hadoop_path(f"{self.path}/{name}")
        return (
            self._array_text(self._files.listStatus(folder))
            if self._files.exists(folder)
            else ""
        )

    def _create(self, path: str, content: bytes) -> None:
        stream = self._files.create(self._hadoop_path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
