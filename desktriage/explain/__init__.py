"""Word-level explanations of predictions, and aggregate reports over them.

Each method expands a table of messages into perturbed rows, scores them with the model like any other table,
and aggregates the scores per message. The methods therefore work with any model that outputs probabilities.
"""
