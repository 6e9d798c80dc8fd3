"""Serving layer for the app and hosted report: extract, paginated views, searches and charts."""
