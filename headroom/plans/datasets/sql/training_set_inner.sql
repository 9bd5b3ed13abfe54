-- uses: conversion_dataset, limit_intervals
SELECT * FROM conversion_dataset JOIN limit_intervals USING (user_id)
