-- uses: conversion_dataset
SELECT *, row_number() OVER (PARTITION BY product ORDER BY user_id) AS row_no
FROM conversion_dataset
QUALIFY row_no <= 50 OR row_no > count(*) OVER (PARTITION BY product) - 50
