"""ledgerline: business-operations analytics on Spark DataFrames.

The library turns the reports, scheduled sweeps and document-event rules of an
ERP (helpdesk, CRM, sales, procurement, projects, people and access control)
into set-based Spark jobs over whole tables.

Layout:

* ``sources``   - reading tables and the document change log, writing
                  snapshots, outboxes and partitioned event tables.
* ``functions`` - shared column expressions (blank handling, text dates,
                  rounding, times of day, business calendars, trees).
* ``operators`` - one module per business area; every operator is a pure
                  function from DataFrames to a DataFrame.
* ``plans``     - runnable jobs: the operators wired to a table folder with
                  their default parameters, plus multi-step batches.
* ``streaming`` - Structured Streaming versions of the rules that carry
                  state from event to event.
"""

__version__ = "0.1.0"
