"""Operators over DataFrames, one module per domain.

relational (project, filter, count, aggregate, preview), tables (create and load),
mutations (staged rewrites, schema changes, drops), catalog (inventory, columns,
details, partitions, statistics), checks (check-log reports), calendars (working
days and run gates), arrivals (expected mail), archives (code blocks, scripts,
XML probes), paths (tree listings and rollups), access (groups, permissions,
attribution), model (denied-event model), ordinal (distributed row numbering).
"""
