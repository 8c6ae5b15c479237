"""bridgeledger: Spark operators for a book of short-term overdraft ("bridging") loans.

The library prices bridging loans with daily compounding, grace after the expected
inflow and escalation to the standard rate; decides activations under a rolling
usage limit; forecasts inflows and shortfalls; settles loans against income; turns
account activity into throttled inbox messages; and runs the same rules as
Structured Streaming jobs.

Every operator is a plain function from DataFrames to a DataFrame.  Operators never
read the wall clock (the valuation date ``as_of`` is an argument), never draw random
numbers and never collect rows to the driver.
"""

__version__ = "0.1.0"
