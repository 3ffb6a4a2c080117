"""Landed JSON files that wrap a list of elements in an envelope.

A file is *readable* if its whole ``body`` is a valid JSON array of one object with a readable
``last_updated``. Every scalar is parsed as text and typed afterwards, because the sources switch
between ``1``, ``"1"`` and ``true`` and a typed JSON schema would silently turn two of those into null.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.times import from_epoch
from strata.names import quoted, require_known
from strata.operators.columns import compute_once
from strata.operators.flatten import FlattenSpec, flatten

# Elements are "listed" in this order; where they disagree, the last one listed wins.
LISTING_ORDER = ("file_path", "position")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flaw",
}
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# Everything up to the next number outside a string, and that number. \G lets no match begin inside a string.
_NEXT_NUMBER = (
    rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_JSON_NUMBER})(?=\s*+[,}}\]])'
)
_SKIPPED_FIELD_TYPE = "struct<>"


@dataclass(frozen=True)
class Field:
    """A JSON field: the shape it is parsed as, and how the parsed value becomes a column (None keeps it)."""

    read: Callable[[str], Column] | None = None
    shape: str = "string"

    def column(self, source: str, name: str) -> Column:
        """The parsed value in column ``source``, typed and named."""
        return (
            self.read(source).alias(name)
            if self.read
            else F.expr(f"{source} AS {quoted(name)}")
        )


@dataclass(frozen=True)
class Feed:
    """One kind of landed file.

    Attributes:
        name: The feed's name, as in the landing folder.
        key: The field that identifies an element.
        fields: The element fields that the feed's tables keep.
        list_name: The member of the envelope's ``data`` that holds the list; None if ``data`` is the list.
        bronze_fields: Further element fields, which only bronze offers by name.
    """

    name: str
    key: str
    fields: Mapping[str, Field]
    list_name: str | None = None
    bronze_fields: Mapping[str, Field] = dataclasses.field(default_factory=dict)


@dataclass(frozen=True)
class Provider:
    """A source whose feeds share one envelope.

    Attributes:
        feed_column: The column of the landed files that names their feed.
        header: The envelope's scalar fields, among them ``last_updated`` in epoch seconds.
        feeds: The known feeds.
    """

    feed_column: str
    header: Mapping[str, Field]
    feeds: Sequence[Feed]

    @property
    def names(self) -> list[str]:
        """The names of the known feeds."""
        return [feed.name for feed in self.feeds]

    def feed(self, name: str) -> Feed:
        """The feed of that name; unknown names are rejected."""
        return self.feeds[
            self.names.index(require_known(self.feed_column, name, self.names))
        ]

    def files_of(self, files: DataFrame, feed: Feed) -> DataFrame:
        """The landed files of one feed."""
        return files.filter(F.col(self.feed_column) == feed.name)

    def inspect(self, files: DataFrame) -> DataFrame:
        """Add to each file its ``last_updated``, ``last_updated_ts``, its number of ``elements`` and a ``reason``.

        ``reason`` says why the file cannot be loaded and is null if it can. Elements are skipped, not built.
        """
        unread = [name for name in self.header if name != "last_updated"]
        return self._judge(self._open(files, self.feeds, _SKIPPED_FIELD_TYPE)).drop(
            "data", *unread
        )

    def parse(self, files: DataFrame) -> DataFrame:
        """Like :meth:`inspect`, but also add the header and, as ``data``, the elements with the fields of all feeds."""
        return self._judge(
            self._open(
                files, self.feeds, _build_struct_ddl(_merge_bronze_fields(self.feeds))
            )
        )

    def nested_data(self, feeds: Sequence[Feed]) -> Column:
        """The ``data`` of :meth:`parse` in the shape in which some feeds deliver it, with only their own fields."""

        def entries(list_name: str | None) -> Column:
            owners = [feed for feed in feeds if feed.list_name == list_name]
            members = ", ".join(
                f"e.{quoted(name)} AS {quoted(name)}"
                for name in _merge_bronze_fields(owners)
            )
            listed = F.expr(
                f"transform(data, e -> IF(e IS NULL, NULL, struct({members})))"
            )
            return F.when(
                F.col(self.feed_column).isin([feed.name for feed in owners]), listed
            )

        lists = dict.fromkeys(feed.list_name for feed in feeds)
        return (
            entries(None)
            if None in lists
            else F.struct(*(entries(name).alias(name) for name in lists))
        )

    def envelopes(
        self, files: DataFrame, feed: Feed, fields: Mapping[str, Field] | None = None
    ) -> DataFrame:
        """The readable ones among a feed's files, with their header and their untyped list as ``data``.

        Files from bronze are not parsed again, unless its ``data`` lacks one of the ``fields``.
        """
        fields = feed.fields if fields is None else fields
        if "data" in files.columns:
            stored = files.withColumn(
                "data", self._list_of(F.struct("data"), [feed])
            ).drop("body")
            if set(fields) <= set(stored.schema["data"].dataType.elementType.names):
                return stored
        opened = self._open(
            files.drop("data", *self.header), [feed], _build_struct_ddl(fields)
        )
        return opened.filter("last_updated IS NOT NULL").drop("body", "reason")

    def elements(
        self,
        files: DataFrame,
        feed: Feed,
        fields: Mapping[str, Field] | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """One typed row per element of a feed's readable files, with ``last_updated`` and the listing order.

        Only ``fields`` are read; by default all of the feed's. ``keep`` names file or header columns to carry along.
        """
        fields = feed.fields if fields is None else fields
        lists = self.envelopes(files, feed, fields).select(
            *keep, "file_path", "last_updated", "data"
        )
        raw = flatten(
            lists, FlattenSpec("data", fields=list(fields), position="position")
        )
        typed = (field.column(quoted(name), name) for name, field in fields.items())
        return raw.select(*typed, *keep, "last_updated", *LISTING_ORDER)

    def untyped_elements(self, files: DataFrame) -> DataFrame:
        """One row per element of all known feeds' readable files: ``element`` maps any field name to its text."""
        known = files.filter(F.col(self.feed_column).isin(self.names))
        opened = self._open(known, self.feeds, "map<string, string>").filter(
            "last_updated IS NOT NULL"
        )
        elements = opened.select(
            self.feed_column, "last_updated", F.explode_outer("data").alias("element")
        )
        return elements.filter("element IS NOT NULL")

    def _judge(self, opened: DataFrame) -> DataFrame:
        reason = (
            F.when(
                ~F.col(self.feed_column).isin(self.names), f"unknown {self.feed_column}"
            )
            .when(F.col("body") == "", "empty file")
            .otherwise(F.col("reason"))
        )
        return opened.withColumns(
            {
                "last_updated_ts": from_epoch(F.col("last_updated")),
                "elements": F.expr("CAST(coalesce(array_size(data), 0) AS bigint)"),
                "reason": reason,
            }
        )

    def _open(self, files: DataFrame, feeds: Sequence[Feed], element: str) -> DataFrame:
        """Add the typed header, the list as ``data``, and the ``reason`` if the file is unreadable."""
        # The parser would turn 0.50 into "0.5", so numbers are quoted first wherever any of them is read as text.
        body = (
            F.col("body")
            if element == _SKIPPED_FIELD_TYPE
            else F.regexp_replace("body", _NEXT_NUMBER, '$1"$2"')
        )
        parsed = compute_once(
            files,
            {"_parsed": _parse_envelope(body, self._envelope_type(feeds, element))},
        )
        parsed = parsed.select("*", "_parsed.*")

        # The parser reports broken JSON and a value of an unexpected shape alike, and carries on after both.
        # Only for those rare files, a second look tells the two apart and saves the objects of a mixed list.
        flawed = F.expr("_flaw IS NOT NULL")
        sealed = " AND ".join(
            f"get(get(_files, {at}), 0)._seal = string(xxhash64(body))" for at in (0, 2)
        )
        sound = F.expr(
            f"array_size(_files) = 3 AND {sealed} AND array_size(get(_files, 1)) = 1"
        ) & (
            ~flawed
            | _parse_envelope(F.col("body"), _SKIPPED_FIELD_TYPE)["_flaw"].isNull()
        )
        as_text = _parse_envelope(body, self._envelope_type(feeds, "string"))
        entries = self._list_of(F.get(F.get(as_text["_files"], 1), 0), feeds)
        objects = F.transform(
            entries,
            lambda entry: F.when(entry.startswith("{"), F.from_json(entry, element)),
        )

        envelope = F.col("_envelope")
        data = F.coalesce(
            self._list_of(envelope, feeds),
            F.when(flawed & envelope.isNotNull(), objects),
        )
        header = [
            field.column(f"_envelope.{quoted(name)}", name)
            for name, field in self.header.items()
        ]
        reason = """
            CASE WHEN _envelope IS NULL THEN 'not a JSON array of one envelope'
                 WHEN last_updated IS NULL THEN 'no readable last_updated' END AS reason"""
        return (
            parsed.withColumn(
                "_envelope", F.when(sound, F.expr("get(get(_files, 1), 0)"))
            )
            .select("*", *header, data.alias("data"))
            .selectExpr(*map(quoted, [*files.columns, *self.header, "data"]), reason)
        )

    def _envelope_type(self, feeds: Sequence[Feed], element: str) -> str:
        entries = Field(shape=f"array<{element}>")
        lists = {feed.list_name: entries for feed in feeds if feed.list_name}
        return _build_struct_ddl(
            {
                **self.header,
                "_seal": Field(),
                "data": Field(shape=_build_struct_ddl(lists)) if lists else entries,
            }
        )

    def _list_of(self, envelope: Column, feeds: Sequence[Feed]) -> Column:
        data = envelope["data"]
        if len({feed.list_name for feed in feeds}) == 1:
            return data[feeds[0].list_name] if feeds[0].list_name else data
        name = F.col(self.feed_column)
        return F.coalesce(
            *(F.when(name == feed.name, data[feed.list_name]) for feed in feeds)
        )


def _build_struct_ddl(fields: Mapping[str, Field]) -> str:
    return f"struct<{', '.join(f'{quoted(name)}: {field.shape}' for name, field in fields.items())}>"


def _merge_bronze_fields(feeds: Sequence[Feed]) -> dict[str, Field]:
    return {
        name: field
        for feed in feeds
        for name, field in {**feed.fields, **feed.bronze_fields}.items()
    }


def _parse_envelope(body: Column, envelope_type: str) -> Column:
    """Parse a body in the middle of a larger document, because the parser ignores text after a complete one.

    The body's own hash stands on both sides of it, so a body that breaks out of its place loses one of these seals.
    """
    seal = F.expr("""concat('[{"_seal":"', xxhash64(body), '"}]')""")
    document = F.concat(
        F.lit('{"_files":['), F.concat_ws(",", seal, body, seal), F.lit("]}")
    )
    return F.from_json(
        document,
        f"_files array<array<{envelope_type}>>, _flaw string",
        _STRICT_JSON_OPTIONS,
    )
