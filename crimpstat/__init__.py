"""crimpstat: Spark jobs for crimp-height inspection logs.

The package turns sparse, hand-kept inspection sheets into typed tables,
accounts for the physical samples used per order, line, period and part
number, and runs X-bar/R statistical process control (limits, Cp/Cpk and
run-rule signals) over every process series in one distributed plan.

Layout:
  functions/  column expressions (cleaning, typing, line names, labels)
  sources/    readers for the raw tables, sheet cells and workbook files
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs, one per published table or report
  sinks/      writers (booking CSV, report bundles, job outputs)
  streaming/  Structured Streaming variants of the accounting and SPC jobs
"""

__version__ = "0.1.0"
