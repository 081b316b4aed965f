"""agrigrid: Spark jobs that turn raw field-sensor readings into a clean,
complete parcel-by-day panel, before/after-sowing comparisons and data-quality
reports.

Sub-packages:

- ``functions``: column expressions (date repair, numeric coercion, range rules,
  status vocabulary, calendar helpers).
- ``sources``: table readers that bind columns by name, writers and the
  output workspace.
- ``operators``: generic DataFrame -> DataFrame building blocks (collapse,
  densify, anchor windows, runs, profiles, rankings).
- ``plans``: the parcel preset and every report and job built from it.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
