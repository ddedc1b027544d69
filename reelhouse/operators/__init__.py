"""Reusable building blocks: keyed table maintenance, record linkage, running
totals over a global order, regression, classifiers, the joint network
trainer, batched linear solves and polynomial fits."""
