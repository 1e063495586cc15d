"""Spatial analysis of sites, grid cells and their neighbours."""
