"""Spark-native panels of campaign giving, insurance exposure and survey covariates.

The package turns raw campaign-finance matrices, itemized gift filings, yearly
county insurance estimate files and weighted person records into donor,
county and state panels, descriptive tables and fixed-effects estimates.
Everything is a lazy DataFrame plan; only k x k regression matrices and a few
scalars ever reach the driver.

Layout:
  sources/    table readers, the yearly estimate line parser, writers
  functions/  column expressions (classification, codes, formatting)
  operators/  reusable DataFrame operators (rollups, allocation, dispersion,
              histograms, quantiles, sketches, regressions)
  plans/      the end-to-end jobs, one function per published table
  streaming/  Structured Streaming jobs over gift filings
"""

__all__ = ["jobs"]
