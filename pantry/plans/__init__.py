"""Query plans: each public function takes (spark, path) and returns a DataFrame.

reports   canned supply/demand/claim-outcome reports
insights  operational analyses (stock at risk, waste, scorecards, trends)
feeds     chart-ready tables (shares, positioned bars, series)
profile   null counts, column types, previews, the cleaned claims table
audits    key/reference constraints and form domains
loads     uploads with per-row checks and quarantine, strict parsing, upsert
changes   batched insert/update/delete requests with form and table checks
sketches  bounded-memory estimates: distinct counts, quantiles, heavy hitters
networks  connected components: redistribution networks, duplicate providers
models    completion model, demand forecast, receiver segments
named     run a report by its title
"""
