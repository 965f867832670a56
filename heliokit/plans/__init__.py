"""Jobs: each reads the tables folder it is given and returns a DataFrame.

Jobs compose the operators into the flows a data team runs: cleaning and
merging, quality reports, profiles, features, scaling, training, hold-out
evaluation and scenario forecasts. Jobs that must leave tables behind write
them under a fresh run folder in the session's shared checkpoint folder.
"""
