"""Name -> query function map used by the tests (mirrors the plan modules)."""

from ledgerline.plans import contact, credit, ingest, people, sales, waste

QUERIES = {}
for module in (sales, contact, credit, people, waste, ingest):
    for name in dir(module):
        obj = getattr(module, name)
        if callable(obj) and not name.startswith("_") and getattr(obj, "__module__", "") == module.__name__:
            QUERIES.setdefault(name, obj)
