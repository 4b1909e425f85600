"""pledgeworks: Spark-native analytics for crowdfunding campaign exports.

The package audits and repairs raw campaign records, converts money to USD
by month, derives text and calendar features, profiles segments with exact
medians and distribution-free intervals, and fits and scores additive
effects models, regression trees and their ensemble. All row-level work is
expressed with the DataFrame API so that Catalyst plans it.

Layout:
    sources    readers for the raw export, the rate sheet and crawler updates
    functions  column expressions (text, calendar, bins, maths)
    operators  column-generic DataFrame operators (ranks, intervals, density...)
    plans      the campaign jobs that compose the operators
    streaming  Structured Streaming versions of the ingest and update jobs
"""

__version__ = "0.1.0"
