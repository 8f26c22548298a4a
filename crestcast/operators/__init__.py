"""DataFrame transformations.

``relations``, ``skew``, ``running``, ``intervals``, ``series``, ``quantiles`` and
``distributions`` are generic. The other modules apply them to traces, meter readings and forecasts.
"""
