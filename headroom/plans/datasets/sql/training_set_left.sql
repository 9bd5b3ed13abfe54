-- uses: conversion_dataset, limit_intervals
SELECT * FROM limit_intervals LEFT JOIN conversion_dataset USING (user_id)
