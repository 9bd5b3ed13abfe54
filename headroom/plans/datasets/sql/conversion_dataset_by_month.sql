-- The layout of the snapshots changes nothing.
-- uses: conversion_dataset
SELECT * FROM conversion_dataset
