"""DataFrame -> DataFrame operators.

None of them collects data rows to the driver.  A few read a single value
once (the exchange rate that serves a run, a page's total, the highest
stored id) and use it as a literal of the plan.
"""
