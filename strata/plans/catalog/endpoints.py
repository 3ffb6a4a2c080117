"""Definitions of the five film catalogue endpoints. Adding an endpoint only requires an entry here."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from strata.functions.typed import as_bigint, as_double
from strata.sources.envelopes import Feed, Field, Provider
from strata.sources.inputs import InputTable

CATALOG_FILES = InputTable(
    "film_catalog_files",
    "file_path string, endpoint string, landed_at timestamp, body string",
)

# Fields that reference other records, as an array of URLs or a single URL. All other fields are plain strings.
ARRAY_LINK_FIELDS = ("people", "species", "locations", "vehicles", "residents", "films")
SCALAR_LINK_FIELDS = ("pilot",)

# The fields stored in each endpoint's silver table.
ENDPOINT_FIELDS = {
    "films": "id title original_title original_title_romanised image movie_banner description director producer "
    "release_date running_time rt_score people species locations vehicles url",
    "people": "id name gender age eye_color hair_color films species url",
    "locations": "id name climate terrain surface_water residents films url",
    "species": "id name classification eye_colors hair_colors people films url",
    "vehicles": "id name description vehicle_class length pilot films url",
}


@dataclass(frozen=True)
class Endpoint(Feed):
    """Configuration for loading an endpoint into one silver table.

    Attributes:
        table: Target table name. Defaults to the endpoint name.
        rename: Mapping from source names in ``fields`` to target column names.
        drop: Envelope fields to exclude. ``last_updated`` is always retained.
        keys: Target columns used as the upsert key.
    """

    table: str | None = None
    rename: Mapping[str, str] = field(default_factory=dict)
    drop: Sequence[str] = ("type", "ttl", "version")
    keys: Sequence[str] = ("id",)

    @property
    def table_name(self) -> str:
        """The table name, without the source prefix."""
        return self.table or self.name


def _build_field(name: str) -> Field:
    return Field(shape="array<string>" if name in ARRAY_LINK_FIELDS else "string")


CATALOG = Provider(
    feed_column="endpoint",
    header={
        "type": Field(),
        "ttl": Field(as_bigint),
        "version": Field(as_double),
        "last_updated": Field(as_double),
    },
    feeds=[
        Endpoint(
            name=endpoint,
            key="id",
            fields={name: _build_field(name) for name in field_names.split()},
        )
        for endpoint, field_names in ENDPOINT_FIELDS.items()
    ],
)

# An additional table loaded from the films endpoint, with one row per film and distinct score.
FILM_SCORES = replace(
    CATALOG.feed("films"),
    table="film_scores",
    fields=dict.fromkeys(["id", "title", "rt_score", "Age Rating"], Field()),
    rename={"title": "film_title", "rt_score": "score", "Age Rating": "age_rating"},
    drop=("type", "ttl"),
    keys=("id", "score"),
)
